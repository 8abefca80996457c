SELECT invoice_id, track_id, unit_price, quantity,
       (unit_price * quantity)::DECIMAL(20, 2) AS amount,
       customer_id, billing_country, country AS customer_country,
       song.name AS track_name, album_id, title AS album_title,
       artist_id, artist.name AS artist_name, genre_id, genre.name AS genre_name,
       date_trunc('month', invoice_date)::DATE AS invoice_month
FROM invoice_line
LEFT JOIN invoice USING (invoice_id)
LEFT JOIN store_customer USING (customer_id)
LEFT JOIN (SELECT DISTINCT * FROM track) song USING (track_id)
LEFT JOIN album USING (album_id)
LEFT JOIN artist USING (artist_id)
LEFT JOIN genre USING (genre_id)
