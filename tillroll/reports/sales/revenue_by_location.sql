SELECT COLUMNS('billing_(.*)') AS '\1',
       count(*) AS total_invoices, sum(total)::DECIMAL(20, 2) AS total_revenue
FROM invoice
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
