WITH aged AS (
    SELECT customer_id, country, coalesce(total, 0) AS amount,
           (SELECT max(invoice_date)::DATE FROM invoice) - invoice_date::DATE AS age
    FROM invoice JOIN store_customer USING (customer_id)
), periods AS (
    SELECT customer_id, country,
           (sum(amount) FILTER (age BETWEEN 180 AND 359))::DECIMAL(20, 2) AS earlier_revenue,
           (sum(amount) FILTER (age BETWEEN 0 AND 179))::DECIMAL(20, 2) AS recent_revenue
    FROM aged
    GROUP BY ALL
)
SELECT *, 1 - recent_revenue::DOUBLE / earlier_revenue AS decline
FROM periods
WHERE earlier_revenue > 0 AND 2 * recent_revenue <= earlier_revenue
