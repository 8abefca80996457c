-- Letters that have no decomposition, such as a slashed o, are only folded by the Spark report.
WITH spelling AS (
    SELECT COLUMNS('billing_(.*)') AS '\1',
           min(invoice_id) AS first_id, count(*) AS invoices, sum(total) AS revenue
    FROM invoice
    GROUP BY ALL
)
SELECT min(first_id) AS first_invoice_id,
       first(country ORDER BY invoices DESC, first_id) AS country,
       first(state ORDER BY invoices DESC, first_id) AS state,
       first(city ORDER BY invoices DESC, first_id) AS city,
       count(*) AS spellings, sum(invoices)::BIGINT AS total_invoices,
       sum(revenue)::DECIMAL(20, 2) AS total_revenue
FROM spelling
GROUP BY [lower(strip_accents(trim(part, ' '))) FOR part IN [country, state, city]]
