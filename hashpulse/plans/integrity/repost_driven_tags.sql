WITH uses AS (
    SELECT entity_tags.second // 600 * 600 + 600 AS end_second, tag, repost_of,
        count(repost_of) OVER (PARTITION BY entity_tags.second // 600, tag, repost_of) AS siblings
    FROM entity_tags JOIN first_posts USING (post_id)
)
SELECT to_timestamp(end_second) AS window_end,
    row_number() OVER (PARTITION BY end_second ORDER BY count(*) DESC, tag)::INT AS rank,
    tag, count(*) AS n_posts, count(repost_of) AS reposts,
    first(repost_of ORDER BY siblings DESC, repost_of) AS top_parent, max(siblings) AS top_reposts
FROM uses GROUP BY end_second, tag QUALIFY rank <= 10
