WITH windowed AS (
    SELECT window_seconds, tag,
        second // 60 * 60 + unnest(range(60, window_seconds + 1, 60)) AS end_second
    FROM (SELECT *, unnest([300, 900, 3600]) AS window_seconds FROM post_tags)
)
SELECT window_seconds, to_timestamp(end_second) AS window_end,
    row_number() OVER (report ORDER BY count(*) DESC, tag)::INT AS rank,
    tag, count(*) AS n, count(*) OVER report AS total
FROM windowed GROUP BY window_seconds, end_second, tag
WINDOW report AS (PARTITION BY window_seconds, end_second)
QUALIFY rank <= 10
