SELECT a AS tag,
    row_number() OVER (PARTITION BY a ORDER BY shared / either DESC, shared DESC, b)::INT AS rank,
    b AS related_tag, shared, shared / either AS similarity
FROM tag_pairs WHERE shared >= 2 QUALIFY rank <= 5
