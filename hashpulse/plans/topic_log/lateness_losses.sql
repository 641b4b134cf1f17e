WITH delays AS (
    SELECT topic,
        epoch_us(max(ts) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)) - epoch_us(ts)
            AS behind,
        len(list_filter(string_split(msg_value, ' '), lambda piece: starts_with(piece, '#'))) AS n
    FROM records
)
SELECT topic, lateness, count(*) AS records,
    count(*) FILTER (behind > lateness * 1000000) AS late_records,
    coalesce(sum(n) FILTER (behind > lateness * 1000000), 0)::BIGINT AS late_tag_uses
FROM (SELECT *, unnest([1, 2, 5, 10, 30, 60, 300]) AS lateness FROM delays)
GROUP BY topic, lateness
