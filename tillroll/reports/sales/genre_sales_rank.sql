SELECT name AS genre, sum(unit_price * quantity)::DECIMAL(20, 2) AS total_sales,
       rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS sales_rank
FROM invoice_line
JOIN (SELECT DISTINCT track_id, genre_id FROM track) USING (track_id)
JOIN genre USING (genre_id)
WHERE invoice_id IN (SELECT invoice_id FROM invoice WHERE billing_country = 'USA')
GROUP BY name
ORDER BY sales_rank, name NULLS LAST
