WITH RECURSIVE needed AS (
    SELECT greatest(3, count(DISTINCT post_id) / 2000) AS posts FROM entity_tags
),
common AS (
    SELECT post_id, tag FROM entity_tags
    QUALIFY count(*) OVER (PARTITION BY tag) >= (SELECT posts FROM needed)
),
bundles AS (
    SELECT post_id, [tag] AS bundle FROM common
    UNION ALL
    SELECT post_id, list_append(bundle, tag) FROM bundles JOIN common USING (post_id)
    WHERE tag > bundle[-1] AND len(bundle) < 4
)
SELECT array_to_string(bundle, ' ') AS tags, len(bundle)::INT AS n_tags, count(*) AS support
FROM bundles WHERE len(bundle) > 1
GROUP BY bundle HAVING count(*) >= (SELECT posts FROM needed)
