WITH loads AS (
    SELECT epoch_us(ts) // 600000000 * 600 + 600 AS end_second, topic, partition_id, count(*) AS n
    FROM messages GROUP BY ALL
)
SELECT to_timestamp(end_second) AS window_end, topic, count(*) AS partitions,
    sum(n)::BIGINT AS deliveries, first(partition_id ORDER BY n DESC, partition_id) AS busiest,
    sum(n) / max(n) AS useful_readers
FROM loads GROUP BY end_second, topic
