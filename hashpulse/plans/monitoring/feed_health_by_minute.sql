WITH notices AS (
    SELECT *, epoch_us(ts) // 60000000 AS minute FROM feed_notices
),
minutes AS (
    SELECT unnest(range(min(minute), max(minute) + 1)) AS m
    FROM (SELECT second // 60 AS minute FROM deliveries UNION SELECT minute FROM notices)
),
withheld_so_far AS (
    SELECT m, coalesce(sum(highest), 0)::BIGINT AS total
    FROM (
        SELECT m, greatest(max(withheld), 0) AS highest
        FROM minutes LEFT JOIN notices ON minute <= m AND kind = 'limit' GROUP BY m, connection_id
    )
    GROUP BY m
)
SELECT *, new_posts / nullif(new_posts + missed, 0) AS coverage
FROM (
    SELECT to_timestamp(m * 60) AS minute_start,
        (SELECT count(*) FROM deliveries WHERE second // 60 = m) AS deliveries,
        (SELECT count(*) FROM first_posts WHERE second // 60 = m) AS new_posts,
        (SELECT count(*) FROM notices WHERE minute = m AND kind = 'delete') AS deletes,
        (SELECT count(*) FROM notices WHERE minute = m AND kind = 'scrub_geo') AS scrubs,
        (SELECT count(*) FROM notices WHERE minute = m AND kind = 'stall') AS stalls,
        total - lag(total, 1, 0) OVER (ORDER BY m) AS missed,
        (SELECT max(percent_full) FROM notices WHERE minute = m AND kind = 'stall')
            AS max_percent_full
    FROM withheld_so_far
)
