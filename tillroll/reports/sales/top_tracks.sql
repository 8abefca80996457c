SELECT track_id, song.name AS track_name, genre.name AS genre_name,
       sum(quantity)::BIGINT AS total_units_sold
FROM invoice_line
JOIN (SELECT DISTINCT * FROM track) song USING (track_id)
JOIN genre USING (genre_id)
WHERE invoice_id IN (SELECT invoice_id FROM invoice WHERE billing_country = 'USA')
GROUP BY ALL
ORDER BY total_units_sold DESC NULLS LAST, track_id
LIMIT 5
