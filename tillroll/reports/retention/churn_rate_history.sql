-- Every buyer is judged in every month since their first purchase.
WITH bought AS (
    SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS report_month, 1 AS buys
    FROM invoice JOIN store_customer USING (customer_id)
    WHERE invoice_date IS NOT NULL
), lived AS (
    SELECT customer_id,
           unnest(generate_series(
               min(report_month), (SELECT max(report_month) FROM bought), INTERVAL 1 MONTH
           ))::DATE AS report_month
    FROM bought
    GROUP BY customer_id
), judged AS (
    SELECT customer_id, report_month,
           count(buys) OVER (PARTITION BY customer_id ORDER BY report_month ROWS 5 PRECEDING) = 0
               AS lost
    FROM lived LEFT JOIN bought USING (customer_id, report_month)
), compared AS (
    SELECT *, lag(lost, 1, false) OVER (PARTITION BY customer_id ORDER BY report_month) AS was_lost
    FROM judged
)
SELECT report_month, count(*) AS buyers, count(*) FILTER (lost) AS churned,
       churned / buyers AS churn_share,
       count(*) FILTER (lost AND NOT was_lost) AS newly_churned,
       count(*) FILTER (was_lost AND NOT lost) AS won_back
FROM compared
GROUP BY report_month
