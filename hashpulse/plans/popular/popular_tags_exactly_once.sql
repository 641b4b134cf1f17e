WITH skipped AS (
    SELECT topic, partition_id, max(msg_offset) AS highest FROM messages
    WHERE ts < (SELECT min(ts) FROM messages) + INTERVAL 5 MINUTE GROUP BY ALL
),
uses AS (
    SELECT second, tag FROM record_tags LEFT JOIN skipped USING (topic, partition_id)
    WHERE topic IN ('trends', 'sports') AND (highest IS NULL OR msg_offset > highest)
),
windowed AS (
    SELECT window_seconds, tag,
        second // 2 * 2 + unnest(range(2, window_seconds + 1, 2)) AS end_second
    FROM (SELECT *, unnest([60, 10]) AS window_seconds FROM uses)
)
SELECT window_seconds, to_timestamp(end_second) AS window_end,
    row_number() OVER (report ORDER BY count(*) DESC, tag)::INT AS rank,
    tag, count(*) AS n, count(*) OVER report AS total
FROM windowed GROUP BY window_seconds, end_second, tag
WINDOW report AS (PARTITION BY window_seconds, end_second)
QUALIFY rank <= 10
