WITH gaps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY tag ORDER BY ts) AS gap
    FROM delivery_tags
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY tag ORDER BY ts) AS session_no
    FROM gaps
)
SELECT tag, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n,
    count(DISTINCT user_id) AS n_authors
FROM numbered GROUP BY tag, session_no
