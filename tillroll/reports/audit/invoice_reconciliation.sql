WITH compared AS (
    SELECT invoice_id, total,
           count(line.invoice_id) AS line_count,
           sum(unit_price * quantity)::DECIMAL(20, 2) AS line_sales,
           bool_or(unit_price IS NULL OR quantity IS NULL) AS incomplete
    FROM invoice LEFT JOIN invoice_line line USING (invoice_id)
    GROUP BY ALL
)
SELECT invoice_id,
       CASE WHEN line_count = 0 THEN 'no_lines'
            WHEN total IS NULL THEN 'no_total'
            WHEN incomplete THEN 'incomplete_line'
            WHEN total <> line_sales THEN 'mismatch' END AS issue,
       total, line_count, line_sales, (total - line_sales)::DECIMAL(20, 2) AS difference
FROM compared
WHERE issue IS NOT NULL
