WITH song AS (
    SELECT DISTINCT track_id, name AS track_name, genre_id, artist_id
    FROM track LEFT JOIN album USING (album_id)
), sold AS (
    FROM invoice_line JOIN song USING (track_id)
    WHERE invoice_id IN (SELECT invoice_id FROM invoice WHERE billing_country = 'USA')
), songs AS (
    SELECT track_id, track_name, genre.name AS genre_name, sum(quantity)::BIGINT AS units
    FROM sold JOIN genre USING (genre_id)
    GROUP BY ALL ORDER BY units DESC NULLS LAST, track_id LIMIT 5
), leader AS (
    SELECT artist_id, name, sum(quantity)::BIGINT AS units
    FROM sold JOIN artist USING (artist_id)
    GROUP BY ALL ORDER BY units DESC NULLS LAST, artist_id LIMIT 1
)
SELECT 'Top Tracks' AS category, track_name AS name, genre_name, units AS total_units_sold
FROM songs
UNION ALL
SELECT DISTINCT 'Top Artist', leader.name, genre.name, units
FROM leader JOIN song USING (artist_id) JOIN genre USING (genre_id)
