WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY post_id)::INT AS n_tags
    FROM (SELECT DISTINCT post_id, user_id, ts, second // 5 * 5 AS end_second, tag FROM post_tags)
)
SELECT post_id, user_id, ts, to_timestamp(end_second) AS board_end,
    list(tag ORDER BY rank) AS trending_tags, n_tags
FROM held JOIN minute_window_reports USING (end_second, tag)
GROUP BY ALL HAVING count(*) >= 3
