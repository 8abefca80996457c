FROM (
    SELECT customer_id, first_name, last_name, billing_country AS country,
           sum(total)::DECIMAL(20, 2) AS total_revenue
    FROM invoice JOIN store_customer USING (customer_id)
    GROUP BY ALL
)
QUALIFY dense_rank() OVER (PARTITION BY country ORDER BY total_revenue DESC NULLS LAST) <= 5
ORDER BY country DESC NULLS LAST, total_revenue DESC NULLS LAST, customer_id
