WITH running AS (
    SELECT customer_id, invoice_id, invoice_date, count(*) OVER so_far AS purchases,
           (sum(coalesce(total, 0)) OVER so_far)::DECIMAL(20, 2) AS revenue
    FROM invoice JOIN store_customer USING (customer_id)
    WHERE invoice_date IS NOT NULL
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_id)
)
FROM running
WHERE revenue >= 100 OR purchases >= 13
QUALIFY purchases = min(purchases) OVER (PARTITION BY customer_id)
