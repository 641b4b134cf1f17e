SELECT *, (epoch_us(resumed_at) - epoch_us(silent_from)) / 1000000 AS silent_seconds
FROM (
    SELECT source, lag(ts) OVER (PARTITION BY source ORDER BY ts) AS silent_from, ts AS resumed_at
    FROM (
        SELECT 'posts' AS source, ts FROM posts
        UNION SELECT 'flume_events', ts FROM flume_events
        UNION SELECT 'messages', ts FROM messages
    )
)
WHERE silent_seconds > 60
