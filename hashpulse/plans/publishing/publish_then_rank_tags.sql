WITH published AS (
    SELECT second, text, unnest(hashtag_entities) FROM trend_deliveries
),
uses AS (
    SELECT * FROM (SELECT second, unnest(string_split(text, ' ')) AS tag FROM published)
    WHERE starts_with(tag, '#')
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
