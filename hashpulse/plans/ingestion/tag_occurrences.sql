SELECT post_id, ts, (place - 1)::INT AS token_no, tag
FROM (
    SELECT *, unnest(pieces) AS tag, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, string_split(text, ' ') AS pieces FROM posts)
)
WHERE starts_with(tag, '#')
