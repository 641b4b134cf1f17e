WITH arrivals AS (
    SELECT 'flume_events' AS source, 'flume events' AS noun, 5 AS width,
        epoch_us(ts) // 5000000 * 5 + 5 AS end_second
    FROM flume_events
    UNION ALL
    SELECT 'messages', 'kafka messages', 2, epoch_us(ts) // 2000000 * 2 + 2 FROM messages
),
batches AS (
    SELECT source, noun, unnest(range(min(end_second), max(end_second) + 1, width)) AS end_second
    FROM arrivals GROUP BY source, noun, width
)
SELECT source, to_timestamp(end_second) AS batch_end, count(width) AS n,
    printf('Received %d %s.', count(width), noun) AS line
FROM batches LEFT JOIN arrivals USING (source, noun, end_second)
GROUP BY source, noun, end_second
