SELECT customer_id, name AS track_name, sum(quantity)::BIGINT AS total_quantity_sold
FROM invoice_line
JOIN (SELECT DISTINCT * FROM track) USING (track_id)
JOIN invoice USING (invoice_id)
JOIN store_customer USING (customer_id)
GROUP BY customer_id, track_id, name
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY total_quantity_sold DESC NULLS LAST, track_id
) = 1
ORDER BY customer_id
