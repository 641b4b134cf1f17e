SELECT *, n_published / n_direct AS factor,
    row_number() OVER (ORDER BY n_direct DESC, tag) AS direct_rank,
    row_number() OVER (ORDER BY n_published DESC, tag) AS published_rank
FROM (
    SELECT tag, count(*) AS n_direct, sum(coalesce(len(hashtag_entities), 0))::BIGINT AS n_published
    FROM delivery_tags GROUP BY tag
)
