WITH lives AS (
    SELECT tag, count(*) AS n, min(ts) AS first_ts,
        first(user_id ORDER BY ts, post_id) AS first_user_id,
        list(ts ORDER BY ts)[(count(*) + 1) // 2] AS half_ts, max(ts) AS last_ts
    FROM post_tags GROUP BY tag
),
peaks AS (
    SELECT tag, count(*) AS peak_n, to_timestamp(end_second) AS peak_end
    FROM minute_window_uses GROUP BY tag, end_second
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY count(*) DESC, end_second) = 1
)
SELECT * FROM lives JOIN peaks USING (tag)
