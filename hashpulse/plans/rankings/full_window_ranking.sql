SELECT to_timestamp(end_second) AS window_end,
    row_number() OVER (PARTITION BY end_second ORDER BY count(*) DESC, tag) AS rank,
    tag, count(*) AS n, count(*) OVER (PARTITION BY end_second) AS total
FROM (SELECT tag, second // 5 * 5 + unnest(range(5, 61, 5)) AS end_second FROM delivery_tags)
GROUP BY end_second, tag
