WITH buyer AS (
    SELECT customer_id, sum(total) AS amount, sum(quantity) AS units
    FROM invoice JOIN invoice_line USING (invoice_id)
    GROUP BY ALL
)
SELECT country, count(*) AS number_of_customers,
       ((sum(amount) * 1000)::BIGINT // count(amount) * 0.001)::DECIMAL(20, 2)
           AS avg_amount_spent_per_customer,
       ((sum(units) * 1000)::BIGINT // count(units) * 0.001)::DECIMAL(20, 2)
           AS avg_tracks_purchased_per_customer
FROM store_customer LEFT JOIN buyer USING (customer_id)
GROUP BY ALL
ORDER BY number_of_customers DESC, country NULLS LAST
