SELECT post_id, (generate_subscripts(entities, 1) - 1)::INT AS entity_no,
    unnest(entities) AS entity, hashtag_entities IS NOT NULL AS supplied
FROM (
    SELECT *, coalesce(
        hashtag_entities,
        regexp_extract_all(text, '(?:^|[^\pL\pN_&])#([\pL\pN_]*\pL[\pL\pN_]*)', 1)
    ) AS entities
    FROM first_posts
)
