WITH starts AS (
    SELECT * FROM consumer_offsets WHERE consumer_group = 'tag_board'
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_id ORDER BY committed_at DESC, next_offset DESC
    ) = 1
),
uses AS (
    SELECT second, tag FROM message_tags LEFT JOIN starts USING (topic, partition_id)
    WHERE topic IN ('trends', 'sports') AND (next_offset IS NULL OR msg_offset >= next_offset)
),
windowed AS (
    SELECT window_seconds, tag,
        second // 2 * 2 + unnest(range(2, window_seconds + 1, 2)) AS end_second
    FROM (SELECT *, unnest([60, 10]) AS window_seconds FROM uses)
)
SELECT window_seconds, to_timestamp(end_second) AS window_end,
    row_number() OVER (report ORDER BY count(*) DESC, tag)::INT AS rank,
    tag, count(*) AS n, count(*) OVER report AS total
FROM windowed GROUP BY window_seconds, end_second, tag
WINDOW report AS (PARTITION BY window_seconds, end_second)
QUALIFY rank <= 10
