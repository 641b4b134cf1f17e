SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS minute_start, count(*) AS events,
    count(*) FILTER (coalesce(octet_length(body), 0) = 0) AS empty,
    count(body) - count(text) AS damaged,
    count(filled) - count(DISTINCT filled) AS repeated
FROM (SELECT *, try(decode(body)) AS text, nullif(body, ''::BLOB) AS filled FROM flume_events)
GROUP BY minute_start
