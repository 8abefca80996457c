WITH buyer AS (
    SELECT customer_id, count(*) AS purchases, sum(total) AS spent,
           max(invoice_date) < (SELECT max(invoice_date) - INTERVAL 6 MONTH FROM invoice) AS lost
    FROM invoice JOIN store_customer USING (customer_id)
    GROUP BY customer_id
), usual AS (
    SELECT customer_id, billing_country AS country, billing_state AS state, billing_city AS city
    FROM invoice
    GROUP BY customer_id, country, state, city
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY count(*) DESC, max(invoice_id) DESC
    ) = 1
)
SELECT ['city', 'state', 'country'][1 + grouping(city) + grouping(state)] AS geo_level,
       country, state, city, count(*) AS customers, count(*) FILTER (lost) AS churned,
       churned / customers AS churn_share, avg(purchases) AS avg_purchases,
       avg(spent)::DOUBLE AS avg_spent
FROM buyer JOIN usual USING (customer_id)
GROUP BY country, ROLLUP (state, city)
