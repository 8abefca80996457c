SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, billing_country,
       count(*) AS total_invoices, count(DISTINCT customer_id) AS buyers,
       sum(total)::DECIMAL(20, 2) AS total_revenue
FROM invoice
WHERE invoice_date IS NOT NULL
GROUP BY ALL
