SELECT to_timestamp(second // 60 * 60) AS minute_start, tag,
    count(*) AS n_seen, count(kind) AS n_retracted, count(*) - count(kind) AS n_net
FROM post_tags
LEFT JOIN (SELECT DISTINCT post_id, kind FROM feed_notices WHERE kind = 'delete') USING (post_id)
GROUP BY ALL
