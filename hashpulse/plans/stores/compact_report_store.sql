WITH windowed AS (
    SELECT window_seconds, tag,
        second // 2 * 2 + unnest(range(2, window_seconds + 1, 2)) AS end_second
    FROM (SELECT *, unnest([60, 10]) AS window_seconds FROM message_tags)
    WHERE topic IN ('trends', 'sports')
),
reports AS (
    SELECT end_second // 3600 * 3600 AS hour, count(*) AS n,
        row_number() OVER (PARTITION BY window_seconds, end_second ORDER BY n DESC, tag) AS rank
    FROM windowed GROUP BY window_seconds, end_second, tag QUALIFY rank <= 10
),
aged AS (
    SELECT *, (SELECT max(second) FROM records) - (hour + 3600) AS age FROM reports
)
SELECT to_timestamp(hour) AS hour_start,
    CASE WHEN age >= 7200 THEN 'expired' WHEN age >= 0 THEN 'compacted' ELSE 'open' END AS state,
    count(*) AS rows_written,
    count(*) FILTER (age < 7200) AS rows_stored,
    count(*) FILTER (age < 7200 AND rank = 1) AS reports_stored,
    coalesce(sum(n) FILTER (age < 7200), 0)::BIGINT AS n_stored
FROM aged GROUP BY hour, age
