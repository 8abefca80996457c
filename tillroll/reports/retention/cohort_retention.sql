WITH purchase AS (
    SELECT customer_id, total,
           date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month,
           date_diff('month', cohort_month, invoice_date) AS months_since
    FROM invoice JOIN store_customer USING (customer_id)
    WHERE invoice_date IS NOT NULL
), cohort AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(
               0, date_diff('month', cohort_month, (SELECT max(invoice_date) FROM invoice))
           )) AS months_since
    FROM purchase
    GROUP BY cohort_month
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention,
       coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
           AS cumulative_value
FROM cohort LEFT JOIN purchase USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
