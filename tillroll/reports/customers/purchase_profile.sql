SELECT customer_id, first_name || ' ' || last_name AS customer_name, count(*) AS total_purchases,
       ((sum(total) * 1000)::BIGINT // count(total) * 0.001)::DECIMAL(20, 2) AS average_order_value,
       sum(total)::DECIMAL(20, 2) AS total_spent
FROM invoice JOIN store_customer USING (customer_id)
GROUP BY ALL
ORDER BY total_spent DESC NULLS LAST, customer_id
