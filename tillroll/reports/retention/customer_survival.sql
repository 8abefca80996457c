WITH buyer AS (
    SELECT country, date_diff('month', min(invoice_date), max(invoice_date)) AS lifetime_months,
           max(invoice_date)::DATE < (SELECT max(invoice_date)::DATE - 180 FROM invoice) AS lost
    FROM invoice JOIN store_customer USING (customer_id)
    WHERE invoice_date IS NOT NULL
    GROUP BY customer_id, country
), exposed AS (
    SELECT *, count(*) OVER (PARTITION BY country ORDER BY lifetime_months DESC) AS at_risk
    FROM buyer
)
SELECT country, lifetime_months, at_risk,
       count(*) FILTER (lost) AS churned, count(*) FILTER (NOT lost) AS censored,
       product(1 - churned / at_risk) OVER (PARTITION BY country ORDER BY lifetime_months)
           AS survival
FROM exposed
GROUP BY country, lifetime_months, at_risk
