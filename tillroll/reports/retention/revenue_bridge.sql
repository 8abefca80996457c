WITH present AS (
    SELECT customer_id, date_trunc('quarter', invoice_date)::DATE AS quarter_start,
           sum(coalesce(total, 0)) AS spent
    FROM invoice JOIN store_customer USING (customer_id)
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
), carried AS (
    SELECT customer_id, (quarter_start + INTERVAL 3 MONTH)::DATE AS quarter_start, spent AS earlier
    FROM present WHERE quarter_start < (SELECT max(quarter_start) FROM present)
), moved AS (
    SELECT *, CASE WHEN quarter_start = min(quarter_start) OVER (PARTITION BY customer_id) THEN 'new'
                   WHEN earlier IS NULL THEN 'returning' WHEN spent IS NULL THEN 'lapsed'
                   WHEN spent > earlier THEN 'growing' WHEN spent < earlier THEN 'shrinking'
                   ELSE 'steady' END AS movement
    FROM present FULL JOIN carried USING (customer_id, quarter_start)
)
SELECT quarter_start, movement, count(*) AS customers,
       coalesce(sum(earlier), 0)::DECIMAL(20, 2) AS previous_revenue,
       coalesce(sum(spent), 0)::DECIMAL(20, 2) AS revenue,
       (revenue - previous_revenue)::DECIMAL(20, 2) AS revenue_change
FROM moved
GROUP BY quarter_start, movement
