SELECT DISTINCT change_id,
       CASE WHEN invoice_id IS NULL THEN 'no_invoice_id'
            WHEN change_type IN ('upsert', 'void') THEN 'accepted'
            ELSE 'bad_type' END AS outcome,
       committed_at, change_type, invoice_id, total
FROM invoice_feed
