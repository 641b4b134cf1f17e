SELECT to_timestamp(end_second) AS window_end, tag, old_rank, new_rank,
    CASE
        WHEN old_rank IS NULL THEN 'entered'
        WHEN new_rank IS NULL THEN 'left'
        WHEN new_rank < old_rank THEN 'up'
        ELSE 'down'
    END AS movement
FROM (SELECT end_second + 5 AS end_second, tag, rank AS old_rank FROM minute_window_reports)
FULL JOIN (SELECT end_second, tag, rank AS new_rank FROM minute_window_reports)
    USING (end_second, tag)
WHERE old_rank IS DISTINCT FROM new_rank
