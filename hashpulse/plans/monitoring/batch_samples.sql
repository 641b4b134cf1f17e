SELECT batch_end,
    row_number() OVER (PARTITION BY batch_end ORDER BY ts, topic, partition_id, msg_offset)::INT
        AS sample_no,
    topic, partition_id, msg_offset, msg_key, msg_value
FROM (SELECT *, to_timestamp(epoch_us(ts) // 2000000 * 2 + 2) AS batch_end FROM messages)
QUALIFY sample_no <= 10
