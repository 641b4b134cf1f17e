SELECT post_id, user_id, ts, text,
    CASE WHEN NOT scrubbed THEN geo.lat END AS lat, CASE WHEN NOT scrubbed THEN geo.lon END AS lon,
    scrubbed
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM feed_notices n
        WHERE kind = 'scrub_geo' AND n.user_id = p.user_id AND n.post_id >= p.post_id
    ) AS scrubbed
    FROM first_posts p
)
ANTI JOIN (SELECT post_id FROM feed_notices WHERE kind = 'delete') USING (post_id)
