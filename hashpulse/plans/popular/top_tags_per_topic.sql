SELECT topic, to_timestamp(end_second) AS window_end,
    row_number() OVER (report ORDER BY count(*) DESC, tag)::INT AS rank,
    tag, count(*) AS n, count(*) OVER report AS total
FROM (SELECT *, second // 2 * 2 + unnest(range(2, 61, 2)) AS end_second FROM record_tags)
GROUP BY topic, end_second, tag
WINDOW report AS (PARTITION BY topic, end_second)
QUALIFY rank <= 10
