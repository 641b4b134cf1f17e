WITH offsets AS (
    SELECT topic, partition_id, msg_offset, count(*) AS deliveries FROM messages GROUP BY ALL
),
repeats AS (
    SELECT *, msg_offset - row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
        AS run
    FROM offsets WHERE deliveries > 1
)
SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    'repeated' AS kind, sum(deliveries)::BIGINT AS deliveries
FROM repeats GROUP BY topic, partition_id, run
UNION ALL
SELECT topic, partition_id,
    lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1 AS first_offset,
    msg_offset - 1, 'missing', 0
FROM offsets QUALIFY first_offset < msg_offset
