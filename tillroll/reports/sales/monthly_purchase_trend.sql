WITH dated AS (
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, invoice_id, total FROM invoice
), calendar AS (
    SELECT unnest(generate_series(min(invoice_month), max(invoice_month), INTERVAL 1 MONTH))::DATE
           AS invoice_month
    FROM dated
), monthly AS (
    SELECT invoice_month, count(invoice_id) AS total_invoices,
           coalesce(sum(total), 0)::DECIMAL(20, 2) AS total_revenue,
           avg(total)::DOUBLE AS avg_order_value
    FROM calendar LEFT JOIN dated USING (invoice_month)
    GROUP BY ALL
)
SELECT *,
       avg(total_revenue::DOUBLE) OVER (months ROWS 2 PRECEDING) AS moving_revenue,
       total_revenue::DOUBLE / nullif(lag(total_revenue) OVER months, 0) AS revenue_vs_last_month,
       total_revenue::DOUBLE / nullif(lag(total_revenue, 12) OVER months, 0) AS revenue_vs_last_year
FROM monthly
WINDOW months AS (ORDER BY invoice_month)
