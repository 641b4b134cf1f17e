WITH counts AS (
    SELECT to_timestamp(second // 600 * 600 + 600) AS window_end,
        coalesce(nullif(lower(split_part(lang, '-', 1)), ''), 'und') AS lang_code, tag, count(*) AS n
    FROM post_tags GROUP BY ALL
)
SELECT window_end, lang_code,
    row_number() OVER (PARTITION BY window_end, lang_code ORDER BY n DESC, tag)::INT AS rank,
    tag, n, n / sum(n) OVER (PARTITION BY window_end, tag) AS lang_share
FROM counts QUALIFY rank <= 10
