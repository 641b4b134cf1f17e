SELECT post_id, notice_id, p.user_id, p.ts AS posted_at, n.ts AS deleted_at, count(*)::INT AS n_tags
FROM post_tags p JOIN feed_notices n USING (post_id)
WHERE kind = 'delete' AND n.ts BETWEEN p.ts - INTERVAL 60 SECOND AND p.ts + INTERVAL 600 SECOND
GROUP BY ALL
