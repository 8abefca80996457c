WITH buyer AS (
    SELECT min(invoice_date) AS began, max(invoice_date) AS ended,
           count(DISTINCT invoice_id) AS n, sum(unit_price * quantity) AS spent
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    GROUP BY customer_id
), valued AS (
    SELECT date_diff('month', began, ended)
               - ((day(ended), ended::TIME) < (day(began), began::TIME))::INT AS tenure,
           round(round((spent * 1000)::BIGINT // n * 0.001, 2)
                 * round(n * 1000 // nullif(tenure, 0) * 0.001, 2) * tenure, 2) AS worth,
           ended::DATE < (SELECT max(invoice_date)::DATE - 180 FROM invoice) AS lost
    FROM buyer
)
SELECT CASE WHEN worth < 60 THEN 'low' WHEN worth < 100 THEN 'mid' WHEN worth >= 100 THEN 'high'
            ELSE 'unknown' END AS ltv_band,
       count(*) AS customers, count(*) FILTER (lost) AS churned,
       (churned * 100000 // customers * 0.001)::DECIMAL(20, 2) AS churn_rate_percent
FROM valued
GROUP BY ltv_band
