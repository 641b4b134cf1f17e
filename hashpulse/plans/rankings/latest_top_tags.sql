WITH newest AS (
    SELECT unnest([60, 10]) AS window_seconds, max(second) // 2 * 2 + 2 AS end_second FROM records
)
SELECT window_seconds, to_timestamp(end_second) AS window_end,
    row_number() OVER (PARTITION BY window_seconds ORDER BY count(*) DESC, tag)::INT AS rank,
    tag, count(*) AS n, count(*) OVER (PARTITION BY window_seconds) AS total
FROM message_tags JOIN newest ON second >= end_second - window_seconds
GROUP BY window_seconds, end_second, tag
QUALIFY rank <= 10
