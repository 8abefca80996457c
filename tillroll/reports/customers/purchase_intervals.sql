WITH visit AS (
    SELECT DISTINCT customer_id, invoice_date::DATE AS day
    FROM invoice JOIN store_customer USING (customer_id)
    WHERE invoice_date IS NOT NULL
), spaced AS (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM visit
)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap_days,
       median(gap) AS median_gap_days, max(gap) AS longest_gap_days,
       (SELECT max(invoice_date)::DATE FROM invoice) - max(day) AS idle_days
FROM spaced
GROUP BY customer_id
HAVING count(*) >= 2
