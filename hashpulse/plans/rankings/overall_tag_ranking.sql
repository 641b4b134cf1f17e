SELECT tag, row_number() OVER ranking AS rank, n,
    sum(n) OVER ranking / sum(n) OVER () AS cumulative_share
FROM (SELECT tag, count(*) AS n FROM post_tags GROUP BY tag)
WINDOW ranking AS (ORDER BY n DESC, tag)
