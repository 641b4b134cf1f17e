SELECT 'posts' AS source, post_id AS source_id, ts,
    unnest([2 * place - 1, 2 * place])::INT AS line_no,
    unnest(['Tweet:' || coalesce(text, 'null'), 'Hashtag: ' || coalesce(entity, 'null')]) AS line
FROM (
    SELECT *, unnest(hashtag_entities) AS entity, generate_subscripts(hashtag_entities, 1) AS place
    FROM trend_deliveries
)
UNION ALL
SELECT 'feed_notices', notice_id, ts, 1,
    CASE kind
        WHEN 'delete' THEN 'Got a status deletion notice id:' || coalesce(post_id::TEXT, 'null')
        WHEN 'limit' THEN 'Got track limitation notice:' || coalesce(withheld::TEXT, 'null')
        WHEN 'scrub_geo' THEN 'Got scrub_geo event userId:' || coalesce(user_id::TEXT, 'null')
            || 'upToStatusId:' || coalesce(post_id::TEXT, 'null')
        WHEN 'stall' THEN 'Got stall warning:' || coalesce(percent_full::TEXT, 'null')
    END AS line
FROM feed_notices WHERE line IS NOT NULL
