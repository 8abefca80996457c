SELECT country, count(*) AS total_customers
FROM store_customer
GROUP BY ALL
ORDER BY total_customers DESC, country NULLS LAST
