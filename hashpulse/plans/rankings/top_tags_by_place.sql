WITH counts AS (
    SELECT to_timestamp(second // 3600 * 3600) AS hour_start,
        floor(geo.lat)::INT AS cell_lat, floor(geo.lon)::INT AS cell_lon, tag, count(*) AS n
    FROM post_tags
    WHERE geo.lat BETWEEN -90 AND 90 AND geo.lon BETWEEN -180 AND 180
        AND NOT (geo.lat = 0 AND geo.lon = 0)
    GROUP BY ALL
)
SELECT hour_start, cell_lat, cell_lon, row_number() OVER (cell ORDER BY n DESC, tag)::INT AS rank,
    tag, n, count(*) OVER cell AS total
FROM counts WINDOW cell AS (PARTITION BY hour_start, cell_lat, cell_lon) QUALIFY rank <= 10
