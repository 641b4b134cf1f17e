WITH positions AS (
    SELECT topic, partition_id, next_offset FROM consumer_offsets WHERE consumer_group = 'tag_board'
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_id ORDER BY committed_at DESC, next_offset DESC
    ) = 1
)
SELECT topic, partition_id, msg_offset, ts, msg_value
FROM messages LEFT JOIN positions USING (topic, partition_id)
WHERE topic IN ('trends', 'sports') AND msg_offset >= coalesce(next_offset, msg_offset)
