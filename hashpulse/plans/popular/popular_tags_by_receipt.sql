WITH started AS (
    SELECT epoch_us(min(ts)) // 1000000 + 3600 AS second FROM messages
),
receipts AS (
    SELECT msg_value, greatest(
        (FROM started),
        epoch_us(max(ts) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)) // 1000000
    ) // 2 * 2 + 2 AS pane
    FROM messages WHERE topic IN ('trends', 'sports')
),
windows AS (
    SELECT *, unnest([60, 10]) AS window_seconds FROM (
        SELECT unnest(generate_series((FROM started) // 2 * 2 + 2, max(pane), 2)) AS end_second
        FROM receipts
    )
),
windowed AS (
    SELECT window_seconds, tag, pane + unnest(range(0, window_seconds, 2)) AS end_second
    FROM (SELECT pane, unnest(string_split(msg_value, ' ')) AS tag FROM receipts),
        (SELECT unnest([60, 10]) AS window_seconds)
    WHERE starts_with(tag, '#')
),
reports AS (
    SELECT window_seconds, end_second, tag, count(*) AS n, count(*) OVER report AS total,
        row_number() OVER (report ORDER BY count(*) DESC, tag)::INT AS rank
    FROM windowed GROUP BY window_seconds, end_second, tag
    WINDOW report AS (PARTITION BY window_seconds, end_second)
    QUALIFY rank <= 10
)
SELECT window_seconds, to_timestamp(end_second) AS window_end, coalesce(rank, 0) AS rank, tag,
    coalesce(n, 0) AS n, coalesce(total, 0) AS total, coalesce(received, 0) AS received
FROM windows
LEFT JOIN reports USING (window_seconds, end_second)
LEFT JOIN (SELECT pane, count(*) AS received FROM receipts GROUP BY pane) ON pane = end_second
