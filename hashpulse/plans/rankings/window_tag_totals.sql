WITH ends AS (
    SELECT unnest(range(min(second) // 2 * 2 + 2, max(second) + 3, 2)) AS end_second FROM records
),
windowed AS (
    SELECT window_seconds, tag,
        second // 2 * 2 + unnest(range(2, window_seconds + 1, 2)) AS end_second
    FROM (SELECT *, unnest([60, 10]) AS window_seconds FROM message_tags)
)
SELECT window_seconds, to_timestamp(end_second) AS window_end,
    count(DISTINCT tag) AS total, count(tag) AS occurrences
FROM (SELECT *, unnest([60, 10]) AS window_seconds FROM ends)
LEFT JOIN windowed USING (window_seconds, end_second)
GROUP BY window_seconds, end_second
