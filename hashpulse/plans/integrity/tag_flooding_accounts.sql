SELECT *, sum(user_posts) OVER tag_window::BIGINT AS tag_posts,
    count(*) OVER tag_window - 1 AS other_authors
FROM (
    SELECT to_timestamp(second // 600 * 600 + 600) AS window_end, tag, user_id, count(*) AS user_posts
    FROM entity_tags GROUP BY ALL
)
WINDOW tag_window AS (PARTITION BY window_end, tag)
QUALIFY user_posts >= 5 AND 2 * user_posts >= tag_posts
