SELECT 'tags' AS topic, post_id || '-' || (place - 1) AS msg_key, entity AS msg_value, ts
FROM (
    SELECT *, unnest(hashtag_entities) AS entity, generate_subscripts(hashtag_entities, 1) AS place
    FROM first_posts
)
WHERE entity IS NOT NULL
