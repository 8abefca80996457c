WITH sold AS (
    SELECT billing_country AS country, song.*, unit_price * quantity AS amount
    FROM invoice_line
    JOIN (SELECT DISTINCT * FROM track) song USING (track_id)
    JOIN invoice USING (invoice_id)
    WHERE billing_country IS NOT NULL
), entries (country, category, item_id, item_name, amount) AS (
    SELECT country, 'Track', track_id, name, amount FROM sold
    UNION ALL
    SELECT country, 'Album', album_id, title, amount FROM sold JOIN album USING (album_id)
    UNION ALL
    SELECT country, 'Artist', artist_id, artist.name, amount
    FROM sold JOIN album USING (album_id) JOIN artist USING (artist_id)
    UNION ALL
    SELECT country, 'Genre', genre_id, genre.name, amount FROM sold JOIN genre USING (genre_id)
)
SELECT country, category,
       row_number() OVER (
           PARTITION BY country, category ORDER BY sum(amount) DESC NULLS LAST, item_id
       ) AS chart_position,
       item_id, item_name, sum(amount)::DECIMAL(20, 2) AS total_sales
FROM entries
GROUP BY country, category, item_id, item_name
QUALIFY chart_position <= 5
