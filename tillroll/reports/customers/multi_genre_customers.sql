SELECT customer_id, first_name || ' ' || last_name AS customer_name,
       count(DISTINCT genre_id) AS genre_count
FROM invoice_line
JOIN track USING (track_id)
JOIN genre USING (genre_id)
JOIN invoice USING (invoice_id)
JOIN store_customer USING (customer_id)
GROUP BY ALL
HAVING genre_count >= 3
ORDER BY genre_count DESC, customer_id
