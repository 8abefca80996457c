WITH song AS (
    SELECT DISTINCT track_id, genre_id, artist_id FROM track JOIN album USING (album_id)
), leader AS (
    SELECT artist_id, name AS artist_name, sum(quantity)::BIGINT AS total_units_sold
    FROM invoice_line JOIN song USING (track_id) JOIN artist USING (artist_id)
    WHERE invoice_id IN (SELECT invoice_id FROM invoice WHERE billing_country = 'USA')
    GROUP BY ALL
    ORDER BY total_units_sold DESC NULLS LAST, artist_id
    LIMIT 1
)
SELECT DISTINCT artist_id, artist_name, genre.name AS genre_name, total_units_sold
FROM leader JOIN song USING (artist_id) JOIN genre USING (genre_id)
