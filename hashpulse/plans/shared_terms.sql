-- Terms that the SQL definitions of the queries have in common. "second" is ts in epoch seconds.
WITH deliveries AS (
    SELECT *, epoch_us(ts) // 1000000 AS second FROM posts
),
first_posts AS (
    SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ts) = 1
),
delivery_tags AS (
    SELECT * FROM (SELECT *, unnest(string_split(text, ' ')) AS tag FROM deliveries)
    WHERE starts_with(tag, '#')
),
post_tags AS (
    SELECT * FROM (SELECT *, unnest(string_split(text, ' ')) AS tag FROM first_posts)
    WHERE starts_with(tag, '#')
),
entity_tags AS (
    SELECT DISTINCT post_id, user_id, second, lower(entity) AS tag
    FROM (SELECT *, unnest(hashtag_entities) AS entity FROM first_posts)
    WHERE entity <> ''
),
tag_pairs AS (
    SELECT a.tag AS a, b.tag AS b, count(*) AS shared, a.posts + b.posts - count(*) AS either
    FROM (SELECT *, count(*) OVER (PARTITION BY tag) AS posts FROM entity_tags) a
    JOIN (SELECT *, count(*) OVER (PARTITION BY tag) AS posts FROM entity_tags) b
        ON a.post_id = b.post_id AND a.tag <> b.tag
    GROUP BY a.tag, b.tag, a.posts, b.posts
),
-- One row per tag use of a first delivery and 60-second window, sliding by 5, that holds it.
minute_window_uses AS (
    SELECT *, second // 5 * 5 + unnest(range(5, 61, 5)) AS end_second FROM post_tags
),
minute_window_reports AS (
    SELECT end_second, tag, count(*) AS n,
        row_number() OVER (PARTITION BY end_second ORDER BY count(*) DESC, tag)::INT AS rank
    FROM minute_window_uses GROUP BY end_second, tag QUALIFY rank <= 10
),
records AS (
    SELECT DISTINCT *, epoch_us(ts) // 1000000 AS second FROM messages
),
message_tags AS (
    SELECT *, epoch_us(ts) // 1000000 AS second
    FROM (SELECT *, unnest(string_split(msg_value, ' ')) AS tag FROM messages)
    WHERE starts_with(tag, '#')
),
record_tags AS (
    SELECT * FROM (SELECT *, unnest(string_split(msg_value, ' ')) AS tag FROM records)
    WHERE starts_with(tag, '#')
),
rule_words AS (
    SELECT rule_id, topic,
        list_filter(regexp_split_to_array(lower(phrase), '[\s\x0b.,!?;:"''()#@-]'), lambda w: w <> '')
            AS words
    FROM track_rules WHERE len(words) > 0
),
text_matches AS (
    SELECT text, topic, rule_id
    FROM (
        SELECT DISTINCT text, regexp_split_to_array(lower(text), '[\s\x0b.,!?;:"''()#@-]') AS found
        FROM posts
    )
    JOIN rule_words ON list_has_all(found, words)
),
trend_deliveries AS (
    SELECT * FROM deliveries
    WHERE text IN (SELECT text FROM text_matches WHERE topic = 'trends')
        OR NOT EXISTS (SELECT 1 FROM rule_words WHERE topic = 'trends')
)
