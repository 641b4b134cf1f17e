WITH stumps AS (
    SELECT string_split(text, ' ')[-1] AS stump, list_distinct(hashtag_entities) AS entities
    FROM first_posts WHERE stump LIKE '#%…'
)
SELECT stump, CASE WHEN len(fitting) = 1 THEN '#' || fitting[1] END AS tag, count(*) AS n_posts
FROM (
    SELECT stump, list_filter(entities, lambda entity: starts_with(entity, stump[2:-2])) AS fitting
    FROM stumps
)
GROUP BY stump, tag
