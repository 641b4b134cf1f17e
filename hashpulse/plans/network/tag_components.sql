WITH RECURSIVE edges AS (
    SELECT a, b FROM tag_pairs WHERE shared >= 2 AND 20 * shared >= either
),
reached AS (
    SELECT a AS tag, a AS origin FROM edges
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = tag WHERE origin < b
)
SELECT tag, component, count(*) OVER (PARTITION BY component) AS component_size, links
FROM (SELECT tag, min(origin) AS component FROM reached GROUP BY tag)
JOIN (SELECT a AS tag, count(*) AS links FROM edges GROUP BY a) USING (tag)
