WITH buyer AS (
    SELECT max(invoice_date) < (SELECT max(invoice_date) - INTERVAL 6 MONTH FROM invoice) AS lost
    FROM invoice JOIN store_customer USING (customer_id)
    GROUP BY customer_id
)
SELECT if(lost, 'churned', 'active') AS customer_status, count(*) AS customer_count,
       (count(*) * 100000 // (SELECT count(*) FROM buyer) * 0.001)::DECIMAL(20, 2)
           AS churn_rate_percent
FROM buyer
GROUP BY customer_status
