WITH delivered AS (
    SELECT to_timestamp(second // 60 * 60) AS minute_start, tag, count(*) AS n_delivered
    FROM message_tags GROUP BY ALL
),
once AS (
    SELECT to_timestamp(second // 60 * 60) AS minute_start, tag, count(*) AS n_once
    FROM record_tags GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY minute_start ORDER BY n_delivered DESC, tag) AS rank_delivered,
    row_number() OVER (PARTITION BY minute_start ORDER BY n_once DESC, tag) AS rank_once
FROM delivered JOIN once USING (minute_start, tag)
QUALIFY rank_delivered <= 10 OR rank_once <= 10
