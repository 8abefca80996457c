SELECT name AS genre_name, title AS album_name,
       sum(unit_price * quantity)::DECIMAL(20, 2) AS total_sales
FROM invoice_line
JOIN (SELECT DISTINCT track_id, album_id, genre_id FROM track) USING (track_id)
JOIN album USING (album_id)
JOIN genre USING (genre_id)
WHERE invoice_id IN (SELECT invoice_id FROM invoice WHERE billing_country = 'USA')
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST, genre_name NULLS LAST, album_name NULLS LAST
LIMIT 3
