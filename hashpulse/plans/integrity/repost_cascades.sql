WITH RECURSIVE links AS (
    SELECT post_id, repost_of FROM first_posts
    WHERE repost_of < post_id AND repost_of IN (SELECT post_id FROM posts)
),
traced AS (
    SELECT post_id, post_id AS root_id, 0 AS depth, repost_of IS NOT NULL AS cut_off
    FROM first_posts ANTI JOIN links USING (post_id)
    UNION ALL
    SELECT links.post_id, root_id, depth + 1, cut_off
    FROM traced JOIN links ON links.repost_of = traced.post_id
)
SELECT post_id, root_id, depth, count(*) OVER (PARTITION BY root_id) AS cascade_posts, cut_off
FROM traced
