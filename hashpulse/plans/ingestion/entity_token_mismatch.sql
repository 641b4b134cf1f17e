WITH tokens AS (
    SELECT DISTINCT post_id, tag, true AS is_token FROM post_tags WHERE hashtag_entities IS NOT NULL
),
entities AS (
    SELECT DISTINCT post_id, '#' || unnest(hashtag_entities) AS tag, true AS is_entity FROM first_posts
)
SELECT tag, count(*) FILTER (is_token AND is_entity) AS in_both,
    count(*) FILTER (is_entity IS NULL) AS token_only,
    count(*) FILTER (is_token IS NULL) AS entity_only
FROM tokens FULL JOIN entities USING (post_id, tag)
WHERE tag IS NOT NULL GROUP BY tag HAVING token_only + entity_only > 0
