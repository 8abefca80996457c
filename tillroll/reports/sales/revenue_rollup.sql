SELECT CASE grouping(billing_country, billing_state, billing_city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all'
       END AS geo_level,
       billing_country AS country, billing_state AS state, billing_city AS city,
       count(*) AS total_invoices, count(DISTINCT customer_id) AS buyers,
       sum(total)::DECIMAL(20, 2) AS total_revenue
FROM invoice
GROUP BY ROLLUP (billing_country, billing_state, billing_city)
