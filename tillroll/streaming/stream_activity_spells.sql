WITH spaced AS (
    SELECT customer_id, total, invoice_date::DATE AS day,
           day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM invoice JOIN store_customer USING (customer_id)
    WHERE invoice_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 180) OVER (PARTITION BY customer_id ORDER BY day) AS spell
    FROM spaced
)
SELECT customer_id, min(day) AS spell_start, max(day) AS spell_end,
       count(*) AS total_purchases, sum(total)::DECIMAL(20, 2) AS total_revenue
FROM numbered
GROUP BY customer_id, spell
