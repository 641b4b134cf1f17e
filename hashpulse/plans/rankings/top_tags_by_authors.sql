SELECT to_timestamp(end_second) AS window_end,
    row_number() OVER (PARTITION BY end_second ORDER BY count(DISTINCT user_id) DESC, tag)::INT
        AS rank,
    tag, count(DISTINCT user_id) AS n_authors, count(*) AS n
FROM minute_window_uses GROUP BY end_second, tag QUALIFY rank <= 10
