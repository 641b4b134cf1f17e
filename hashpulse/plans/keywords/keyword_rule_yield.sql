WITH matches AS (
    SELECT rule_id, post_id, len(hashtag_entities) AS copies,
        count(*) OVER (PARTITION BY post_id, topic) AS rules
    FROM first_posts JOIN text_matches USING (text)
)
SELECT rule_id, topic, count(post_id) AS matched, count(*) FILTER (rules = 1) AS sole,
    coalesce(sum(copies), 0)::BIGINT AS records
FROM track_rules LEFT JOIN matches USING (rule_id) GROUP BY ALL
