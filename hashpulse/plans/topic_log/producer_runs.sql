WITH keyed AS (
    SELECT *, msg_key::BIGINT AS key,
        lag(msg_key::BIGINT) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS previous
    FROM records WHERE regexp_full_match(msg_key, '[0-9]{1,18}')
),
numbered AS (
    SELECT *, count(*) FILTER (previous IS NULL OR key <= previous)
        OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS run_no
    FROM keyed
)
SELECT topic, partition_id, run_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    arg_min(key, msg_offset) AS first_key, arg_max(key, msg_offset) AS last_key,
    arg_min(ts, msg_offset) AS started_at, count(*) AS records
FROM numbered GROUP BY ALL
