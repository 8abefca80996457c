WITH paid AS (
    FROM invoice JOIN store_customer USING (customer_id) WHERE payment_method IS NOT NULL
), favourite AS (
    SELECT customer_id, payment_method AS preferred
    FROM paid
    GROUP BY customer_id, payment_method
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY count(*) DESC, max(invoice_id) DESC
    ) = 1
)
SELECT country, payment_method, count(*) AS total_invoices,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS invoice_share,
       avg(total)::DOUBLE AS avg_order_value,
       count(DISTINCT customer_id) FILTER (payment_method = preferred) AS preferring_customers
FROM paid JOIN favourite USING (customer_id)
GROUP BY country, payment_method
