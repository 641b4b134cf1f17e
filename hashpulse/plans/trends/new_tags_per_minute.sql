WITH counts AS (
    SELECT second // 60 AS minute, tag, count(*) AS n FROM delivery_tags GROUP BY ALL
)
SELECT to_timestamp(minute * 60) AS minute_start, count(*) AS active_tags,
    count(*) FILTER (is_new) AS new_tags,
    sum(count(*) FILTER (is_new)) OVER (ORDER BY minute)::BIGINT AS known_tags,
    first(tag ORDER BY n DESC, tag) FILTER (is_new) AS top_new_tag
FROM (SELECT *, minute = min(minute) OVER (PARTITION BY tag) AS is_new FROM counts)
GROUP BY minute
