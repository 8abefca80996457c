WITH buyer AS (
    SELECT (sum(unit_price * quantity) >= 100 OR count(DISTINCT invoice_id) >= 13) IS TRUE
               AS is_vip,
           max(invoice_date)::DATE < (SELECT max(invoice_date)::DATE - 180 FROM invoice) AS lost
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    GROUP BY customer_id
)
SELECT is_vip, count(*) AS customers, count(*) FILTER (lost) AS churned,
       (churned * 100000 // customers * 0.001)::DECIMAL(20, 2) AS churn_rate_percent
FROM buyer
GROUP BY is_vip
