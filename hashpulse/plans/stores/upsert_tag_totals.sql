SELECT tag, count(*) AS n, count(DISTINCT (topic, partition_id, msg_offset)) AS records,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM record_tags GROUP BY tag
