WITH winner AS (
    FROM invoice_feed
    WHERE invoice_id IS NOT NULL AND change_type IN ('upsert', 'void')
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY change_id DESC) = 1
)
FROM invoice ANTI JOIN winner USING (invoice_id)
UNION ALL BY NAME
SELECT * EXCLUDE (committed_at, change_type) FROM winner WHERE change_type = 'upsert'
