SELECT tag, to_timestamp(min(end_second)) AS first_end, to_timestamp(max(end_second)) AS last_end,
    count(*) AS reports, min(rank) AS best_rank, max(n) AS peak_n
FROM (
    SELECT *, end_second - 5 * row_number() OVER (PARTITION BY tag ORDER BY end_second) AS streak
    FROM minute_window_reports
)
GROUP BY tag, streak
