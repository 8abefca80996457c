WITH buyer AS (
    SELECT customer_id, min(invoice_date) AS began, max(invoice_date) AS ended,
           count(DISTINCT invoice_id) AS n, sum(unit_price * quantity) AS spent,
           date_diff('month', began, ended)
               - ((day(ended), ended::TIME) < (day(began), began::TIME))::INT AS tenure,
           round(round((spent * 1000)::BIGINT // n * 0.001, 2)
                 * round(n * 1000 // nullif(tenure, 0) * 0.001, 2) * tenure, 2) AS worth
    FROM invoice_line JOIN invoice USING (invoice_id)
    GROUP BY customer_id
), launch AS (
    SELECT max(invoice_date) AS launched FROM invoice
), chosen (list, customer_id) AS (
    SELECT 'vip', customer_id FROM buyer WHERE spent >= 100 OR n >= 13
    UNION ALL
    SELECT 'retention', customer_id FROM buyer WHERE worth >= 60 AND worth < 100
    UNION ALL
    SELECT 'win_back', customer_id FROM invoice
    GROUP BY customer_id
    HAVING max(invoice_date) < (SELECT launched - INTERVAL 6 MONTH FROM launch)
), winner AS (
    FROM invoice_feed
    WHERE invoice_id IS NOT NULL AND change_type IN ('upsert', 'void')
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY change_id DESC) = 1
), merged AS (
    FROM invoice ANTI JOIN winner USING (invoice_id)
    UNION ALL BY NAME
    FROM winner WHERE change_type = 'upsert'
), response AS (
    SELECT customer_id, sum(total) AS spent, min(invoice_date::DATE - launched::DATE) AS waited
    FROM merged, launch WHERE invoice_date > launched
    GROUP BY customer_id
)
SELECT coalesce(list, 'none') AS campaign, country, count(*) AS customers,
       count(waited) AS responders, responders / customers AS response_share,
       coalesce(sum(spent), 0)::DECIMAL(20, 2) AS revenue, median(waited::DOUBLE) AS median_days
FROM store_customer LEFT JOIN chosen USING (customer_id) LEFT JOIN response USING (customer_id)
GROUP BY list, country
