SELECT topic, post_id, ts, min(rule_id) AS rule_id, text AS msg_value
FROM first_posts JOIN text_matches USING (text)
WHERE len(hashtag_entities) > 0 GROUP BY ALL
