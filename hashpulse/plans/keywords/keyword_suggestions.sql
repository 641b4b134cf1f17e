WITH candidates AS (
    SELECT topic, tag, count(*) AS caught, tag_posts - count(*) AS missed
    FROM (SELECT *, count(*) OVER (PARTITION BY tag) AS tag_posts FROM entity_tags)
    JOIN (SELECT DISTINCT post_id, topic FROM first_posts JOIN text_matches USING (text))
        USING (post_id)
    GROUP BY topic, tag, tag_posts
)
SELECT topic,
    row_number() OVER (PARTITION BY topic ORDER BY missed DESC, caught DESC, tag)::INT AS rank,
    tag, caught, missed
FROM candidates WHERE caught >= 2 AND missed BETWEEN 1 AND caught QUALIFY rank <= 10
