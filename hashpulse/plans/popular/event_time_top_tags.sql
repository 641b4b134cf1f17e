WITH on_time AS (
    SELECT epoch_us(created_at) // 1000000 AS second, text FROM posts
    WHERE ts <= created_at + INTERVAL 30 SECOND
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ts) = 1
),
uses AS (
    SELECT * FROM (SELECT second, unnest(string_split(text, ' ')) AS tag FROM on_time)
    WHERE starts_with(tag, '#')
),
windowed AS (
    SELECT window_seconds, tag,
        second // 5 * 5 + unnest(range(5, window_seconds + 1, 5)) AS end_second
    FROM (SELECT *, unnest([60, 10]) AS window_seconds FROM uses)
)
SELECT window_seconds, to_timestamp(end_second) AS window_end,
    row_number() OVER (report ORDER BY count(*) DESC, tag)::INT AS rank,
    tag, count(*) AS n, count(*) OVER report AS total
FROM windowed GROUP BY window_seconds, end_second, tag
WINDOW report AS (PARTITION BY window_seconds, end_second)
QUALIFY rank <= 10
