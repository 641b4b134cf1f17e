WITH counts AS (
    SELECT start_second, tag, count(*) AS n, count(*) FILTER (second < start_second + 70) AS on_time_n
    FROM (SELECT *, epoch_us(created_at) // 60000000 * 60 AS start_second FROM post_tags)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY start_second ORDER BY n DESC, tag)::INT AS rank,
        row_number() OVER (PARTITION BY start_second ORDER BY on_time_n DESC, tag)::INT AS at_first
    FROM counts
)
SELECT to_timestamp(start_second) AS minute_start, rank, tag, n, on_time_n,
    CASE WHEN at_first <= 10 AND on_time_n > 0 THEN at_first END AS provisional_rank
FROM ranked WHERE rank <= 10
