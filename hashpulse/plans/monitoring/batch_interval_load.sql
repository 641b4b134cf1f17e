WITH arrivals AS (
    SELECT 'posts' AS source, ts, strlen(text) AS bytes FROM posts
    UNION ALL SELECT 'flume_events', ts, octet_length(body) FROM flume_events
    UNION ALL SELECT 'messages', ts, strlen(msg_value) FROM messages
),
loads AS (
    SELECT source, batch_seconds, epoch_us(ts) // 1000000 // batch_seconds * batch_seconds AS start,
        count(*) AS n, coalesce(sum(bytes), 0)::BIGINT AS bytes
    FROM (SELECT *, unnest([1, 2, 5, 10, 30]) AS batch_seconds FROM arrivals)
    GROUP BY ALL
)
SELECT source, to_timestamp(start // 3600 * 3600) AS hour_start, batch_seconds, count(*) AS batches,
    avg(n) AS mean_records, max(n) AS peak_records, max(bytes) AS peak_bytes
FROM loads GROUP BY ALL
