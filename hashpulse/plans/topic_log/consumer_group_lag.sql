WITH checks AS (
    SELECT to_timestamp(unnest(range(min(second) // 600 * 600 + 600, max(second) + 601, 600)))
        AS check_at
    FROM records
),
readers AS (
    SELECT * FROM (SELECT DISTINCT consumer_group, topic FROM consumer_offsets)
    JOIN (SELECT DISTINCT topic, partition_id FROM messages) USING (topic)
),
positions AS (
    SELECT *, (
        SELECT next_offset FROM consumer_offsets c
        WHERE c.consumer_group = r.consumer_group AND c.topic = r.topic
            AND c.partition_id = r.partition_id AND committed_at < check_at
        ORDER BY committed_at DESC, next_offset DESC LIMIT 1
    ) AS next_offset
    FROM (SELECT unnest((SELECT list(check_at) FROM checks)) AS check_at, * FROM readers) r
)
SELECT p.*, count(msg_offset) AS backlog, min(ts) AS oldest_ts
FROM positions p LEFT JOIN records r
    ON r.topic = p.topic AND r.partition_id = p.partition_id
    AND ts < check_at AND msg_offset >= coalesce(next_offset, -9223372036854775808)
GROUP BY ALL
