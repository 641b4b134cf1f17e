WITH gaps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY topic, msg_value ORDER BY ts) AS gap
    FROM records WHERE msg_value IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > 1000000) OVER (PARTITION BY topic, msg_value ORDER BY ts) AS post_no
    FROM gaps
)
SELECT topic, msg_value, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS copies
FROM numbered GROUP BY topic, msg_value, post_no
