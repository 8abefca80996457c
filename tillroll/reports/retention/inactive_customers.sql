SELECT customer_id, first_name || ' ' || last_name AS customer_name,
       max(invoice_date) AS last_purchase_date
FROM invoice JOIN store_customer USING (customer_id)
GROUP BY ALL
HAVING last_purchase_date < (SELECT max(invoice_date) - INTERVAL 3 MONTH FROM invoice)
ORDER BY customer_id
