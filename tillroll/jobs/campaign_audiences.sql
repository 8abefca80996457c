WITH buyer AS (
    SELECT customer_id, min(invoice_date) AS began, max(invoice_date) AS ended,
           count(DISTINCT invoice_id) AS n, sum(unit_price * quantity) AS spent,
           date_diff('month', began, ended)
               - ((day(ended), ended::TIME) < (day(began), began::TIME))::INT AS tenure,
           round(round((spent * 1000)::BIGINT // n * 0.001, 2)
                 * round(n * 1000 // nullif(tenure, 0) * 0.001, 2) * tenure, 2) AS worth
    FROM invoice_line JOIN invoice USING (invoice_id)
    GROUP BY customer_id
), chosen (campaign, customer_id) AS (
    SELECT 'vip', customer_id FROM buyer WHERE spent >= 100 OR n >= 13
    UNION ALL
    SELECT 'retention', customer_id FROM buyer WHERE worth >= 60 AND worth < 100
    UNION ALL
    SELECT 'win_back', customer_id FROM invoice
    GROUP BY customer_id
    HAVING max(invoice_date) < (SELECT max(invoice_date) - INTERVAL 6 MONTH FROM invoice)
)
SELECT campaign, customer_id, first_name || ' ' || last_name AS customer_name, country
FROM chosen JOIN store_customer USING (customer_id)
