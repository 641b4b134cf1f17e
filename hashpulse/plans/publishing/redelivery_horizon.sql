WITH spans AS (
    SELECT min(second) // 3600 * 3600 AS hour, count(*) AS deliveries,
        epoch_us(max(ts)) - epoch_us(min(ts)) AS micros
    FROM deliveries GROUP BY post_id
)
SELECT to_timestamp(hour) AS hour_start, forget_after, count(*) AS n_posts,
    count(*) FILTER (deliveries > 1) AS redelivered,
    count(*) FILTER (micros > forget_after * 1000000::BIGINT) AS at_risk
FROM (SELECT *, unnest([10, 60, 300, 1800, 7200]) AS forget_after FROM spans)
GROUP BY hour, forget_after
