SELECT invoice_date::DATE AS invoice_day, billing_country,
       count(*) AS total_invoices, sum(total)::DECIMAL(20, 2) AS total_revenue
FROM invoice
WHERE invoice_date IS NOT NULL
GROUP BY ALL
