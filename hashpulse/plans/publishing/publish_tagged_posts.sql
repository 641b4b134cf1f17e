SELECT 'trends' AS topic, (row_number() OVER (ORDER BY ts, post_id) - 1)::VARCHAR AS msg_key,
    text AS msg_value, post_id, ts
FROM (SELECT *, unnest(hashtag_entities) FROM trend_deliveries)
