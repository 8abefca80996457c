WITH aged AS (
    SELECT *, (SELECT max(invoice_date)::DATE FROM invoice) - invoice_date::DATE AS age
    FROM invoice JOIN store_customer USING (customer_id)
), spender AS (
    SELECT customer_id, country,
           sum(coalesce(total, 0)) FILTER (age BETWEEN 180 AND 359) AS earlier,
           sum(coalesce(total, 0)) FILTER (age < 180) AS recent
    FROM aged GROUP BY ALL HAVING earlier > 0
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
    SELECT earlier, recent, country, gender,
           CASE WHEN age BETWEEN 0 AND 24 THEN '0-24' WHEN age BETWEEN 25 AND 39 THEN '25-39'
                WHEN age BETWEEN 40 AND 59 THEN '40-59' WHEN age BETWEEN 60 AND 110 THEN '60-110'
                ELSE 'unknown' END AS age_band
    FROM spender LEFT JOIN profile USING (customer_id)
)
SELECT dimension, segment, count(*) AS customers, count(*) - count(recent) AS stopped,
       count(*) FILTER (2 * recent <= earlier) AS declining,
       sum(earlier)::DECIMAL(20, 2) AS earlier_revenue,
       coalesce(sum(recent), 0)::DECIMAL(20, 2) AS recent_revenue,
       1 - recent_revenue / earlier_revenue AS decline,
       (stopped + declining) / customers AS risk_share,
       risk_share / (SELECT nullif(avg((2 * coalesce(recent, 0) <= earlier)::INT), 0) FROM spender)
           AS relative_risk
FROM described UNPIVOT INCLUDE NULLS (segment FOR dimension IN (country, gender, age_band))
GROUP BY dimension, segment
