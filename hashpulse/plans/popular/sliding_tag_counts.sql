WITH windowed AS (
    SELECT window_seconds, tag,
        second // 2 * 2 + unnest(range(2, window_seconds + 1, 2)) AS end_second
    FROM (SELECT *, unnest([60, 10]) AS window_seconds FROM message_tags)
)
SELECT window_seconds, to_timestamp(end_second - window_seconds) AS window_start,
    to_timestamp(end_second) AS window_end, tag, count(*) AS n
FROM windowed GROUP BY window_seconds, end_second, tag
