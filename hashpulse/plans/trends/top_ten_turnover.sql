WITH uses AS (
    SELECT tag, window_seconds,
        second // 5 * 5 + unnest(range(5, window_seconds + 1, 5)) AS end_second
    FROM (SELECT *, unnest([10, 30, 60, 300]) AS window_seconds FROM post_tags)
),
listed AS (
    SELECT window_seconds, end_second, tag,
        row_number() OVER (PARTITION BY window_seconds, end_second ORDER BY count(*) DESC, tag) AS rank
    FROM uses GROUP BY window_seconds, end_second, tag QUALIFY rank <= 10
)
SELECT later.window_seconds, to_timestamp(later.end_second // 3600 * 3600) AS hour_start,
    count(DISTINCT later.end_second) AS reports,
    count(*) - count(earlier.rank) AS entries,
    count(*) FILTER (later.rank = 1 AND earlier.rank IS DISTINCT FROM 1) AS new_leaders,
    (count(*) - count(earlier.rank)) / count(*) AS turnover
FROM listed later
LEFT JOIN listed earlier ON earlier.window_seconds = later.window_seconds
    AND earlier.tag = later.tag AND earlier.end_second = later.end_second - 5
GROUP BY 1, 2
