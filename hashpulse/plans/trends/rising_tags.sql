WITH counts AS (
    SELECT end_second, tag, count(*) FILTER (second >= end_second - 10) AS n10, count(*) AS n60,
        6 * n10 - n60 AS excess
    FROM minute_window_uses GROUP BY end_second, tag
)
SELECT to_timestamp(end_second) AS window_end,
    row_number() OVER (PARTITION BY end_second ORDER BY excess DESC, tag)::INT AS rank,
    tag, n10, n60, excess
FROM counts WHERE n10 >= 2 AND excess > 0 QUALIFY rank <= 10
