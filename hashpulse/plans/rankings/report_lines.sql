WITH ends AS (
    SELECT unnest(range(min(second) // 5 * 5 + 5, max(second) + 6, 5)) AS end_second FROM deliveries
),
windowed AS (
    SELECT window_seconds, tag,
        second // 5 * 5 + unnest(range(5, window_seconds + 1, 5)) AS end_second
    FROM (SELECT *, unnest([60, 10]) AS window_seconds FROM delivery_tags)
),
counts AS (
    SELECT window_seconds, to_timestamp(end_second) AS window_end, tag, count(*) AS n
    FROM (SELECT *, unnest([60, 10]) AS window_seconds FROM ends)
    LEFT JOIN windowed USING (window_seconds, end_second)
    GROUP BY ALL
)
SELECT window_seconds, window_end, 0 AS line_no,
    printf('Popular topics in last %d seconds (%d total):', window_seconds, count(tag)) AS line
FROM counts GROUP BY window_seconds, window_end
UNION ALL
SELECT window_seconds, window_end,
    row_number() OVER (PARTITION BY window_seconds, window_end ORDER BY n DESC, tag)::INT AS line_no,
    tag || ' (' || n || ' tweets)'
FROM counts WHERE tag IS NOT NULL QUALIFY line_no <= 10
