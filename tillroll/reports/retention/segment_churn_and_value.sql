WITH buyer AS (
    SELECT customer_id, country, sum(unit_price * quantity) AS spent,
           max(invoice_date)::DATE < (SELECT max(invoice_date)::DATE - 180 FROM invoice) AS lost
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    GROUP BY customer_id, country
), profile AS (
    -- As yyyymmdd numbers, two dates differ by 10,000 for each completed year.
    SELECT customer_id, gender,
           floor(((SELECT strftime(max(invoice_date), '%Y%m%d')::INT FROM invoice)
                  - strftime(birth_date, '%Y%m%d')::INT) / 10000) AS age
    FROM profile_update
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC
    ) = 1
), described AS (
    SELECT spent, lost, country, gender,
           CASE WHEN age BETWEEN 0 AND 24 THEN '0-24' WHEN age BETWEEN 25 AND 39 THEN '25-39'
                WHEN age BETWEEN 40 AND 59 THEN '40-59' WHEN age BETWEEN 60 AND 110 THEN '60-110'
                ELSE 'unknown' END AS age_band
    FROM buyer LEFT JOIN profile USING (customer_id)
)
SELECT dimension, segment, count(*) AS customers, count(*) FILTER (lost) AS churned,
       churned / customers AS churn_share,
       churn_share / (SELECT nullif(count(*) FILTER (lost), 0) / count(*) FROM buyer)
           AS relative_risk,
       avg(spent)::DOUBLE AS avg_spent
FROM described UNPIVOT INCLUDE NULLS (segment FOR dimension IN (country, gender, age_band))
GROUP BY dimension, segment
