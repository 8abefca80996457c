WITH buyer AS (
    SELECT customer_id,
           (SELECT max(invoice_date)::DATE FROM invoice) - max(invoice_date)::DATE AS idle_days,
           count(*) AS purchases, coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue
    FROM invoice JOIN store_customer USING (customer_id)
    WHERE invoice_date IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY idle_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM buyer
