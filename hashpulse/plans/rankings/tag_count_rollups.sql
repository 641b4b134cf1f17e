SELECT grain, to_timestamp(second // width * width) AS period_start, tag,
    count(*) AS n, count(DISTINCT post_id) AS n_posts, count(DISTINCT user_id) AS n_authors
FROM (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60, 3600, 86400]) AS width
    FROM post_tags
)
GROUP BY ALL
