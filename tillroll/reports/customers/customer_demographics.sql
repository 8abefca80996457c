WITH profile AS (
    -- As yyyymmdd numbers, two dates differ by 10,000 for each completed year.
    SELECT customer_id, gender,
           floor(((SELECT strftime(max(invoice_date), '%Y%m%d')::INT FROM invoice)
                  - strftime(birth_date, '%Y%m%d')::INT) / 10000) AS age
    FROM profile_update
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC
    ) = 1
)
SELECT country, gender,
       CASE WHEN age BETWEEN 0 AND 24 THEN '0-24' WHEN age BETWEEN 25 AND 39 THEN '25-39'
            WHEN age BETWEEN 40 AND 59 THEN '40-59' WHEN age BETWEEN 60 AND 110 THEN '60-110'
            ELSE 'unknown' END AS age_band,
       count(*) AS total_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share
FROM store_customer LEFT JOIN profile USING (customer_id)
GROUP BY country, gender, age_band
