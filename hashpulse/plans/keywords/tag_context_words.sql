WITH post_words AS (
    SELECT DISTINCT post_id,
        unnest(regexp_split_to_array(lower(piece), '[\s\x0b.,!?;:"''()#@-]')) AS word
    FROM (SELECT post_id, unnest(string_split(text, ' ')) AS piece FROM first_posts)
    WHERE NOT regexp_matches(piece, '#|@|://')
),
scores AS (
    SELECT tag, word, count(*) AS shared, count(*) * count(*) / word_posts AS score
    FROM (SELECT * FROM entity_tags QUALIFY count(*) OVER (PARTITION BY tag) >= 10)
    JOIN (SELECT *, count(*) OVER (PARTITION BY word) AS word_posts FROM post_words) USING (post_id)
    WHERE word <> '' GROUP BY tag, word, word_posts
)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY score DESC, word)::INT AS rank,
    word, shared, score
FROM scores WHERE shared >= 2 QUALIFY rank <= 5
