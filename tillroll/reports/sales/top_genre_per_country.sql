SELECT country, name AS genre_name, sum(unit_price * quantity)::DECIMAL(20, 2) AS total_sales
FROM invoice_line
JOIN (SELECT DISTINCT track_id, genre_id FROM track) USING (track_id)
JOIN genre USING (genre_id)
JOIN invoice USING (invoice_id)
JOIN store_customer USING (customer_id)
WHERE country <> 'USA'
GROUP BY country, name
QUALIFY total_sales IS NOT DISTINCT FROM max(total_sales) OVER (PARTITION BY country)
ORDER BY total_sales DESC NULLS LAST, country, genre_name NULLS FIRST
