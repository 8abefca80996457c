WITH winner AS (
    FROM invoice_feed
    WHERE invoice_id IS NOT NULL AND change_type IN ('upsert', 'void')
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY change_id DESC) = 1
), standing AS (
    SELECT billing_country, total FROM invoice ANTI JOIN winner USING (invoice_id)
    UNION ALL
    SELECT billing_country, total FROM winner WHERE change_type = 'upsert'
)
SELECT billing_country, count(*) AS total_invoices, sum(total)::DECIMAL(20, 2) AS total_revenue
FROM standing
GROUP BY ALL
