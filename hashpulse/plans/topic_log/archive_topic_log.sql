SELECT topic, partition_id, to_timestamp(second // 3600 * 3600) AS hour_start, count(*) AS records,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) - count(msg_value) AS null_values,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM records GROUP BY ALL
