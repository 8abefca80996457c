WITH buyer AS (
    SELECT country, count(*) AS purchases, sum(total) AS spent,
           max(invoice_date) < (SELECT max(invoice_date) - INTERVAL 6 MONTH FROM invoice) AS lost
    FROM invoice JOIN store_customer USING (customer_id)
    GROUP BY customer_id, country
)
SELECT country, count(*) AS customers, count(*) FILTER (lost) AS churned,
       (churned * 100000 // customers * 0.001)::DECIMAL(20, 2) AS churn_rate_percent,
       ((sum(purchases) * 1000)::BIGINT // customers * 0.001)::DECIMAL(20, 2) AS avg_purchases,
       ((sum(spent) * 1000)::BIGINT // count(spent) * 0.001)::DECIMAL(20, 2) AS avg_spent
FROM buyer
GROUP BY country
