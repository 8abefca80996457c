WITH buyer AS (
    SELECT country, count(*) AS purchases, sum(total) AS spent,
           max(invoice_date) < (SELECT max(invoice_date) - INTERVAL 6 MONTH FROM invoice) AS lost
    FROM invoice JOIN store_customer USING (customer_id)
    GROUP BY customer_id, country
), measured AS (
    FROM (
        SELECT country, count(*) FILTER (lost) / count(*) AS churn_share,
               avg(purchases) AS avg_purchases, avg(spent)::DOUBLE AS avg_spent
        FROM buyer GROUP BY country
    ) UNPIVOT (x FOR measure IN (churn_share, avg_purchases, avg_spent))
), factors AS (
    FROM (SELECT country, COLUMNS('population|income_per_head')::DOUBLE FROM market)
    UNPIVOT (y FOR factor IN (population, income_per_head))
), wanted AS (
    SELECT measure, unnest(['population', 'income_per_head']) AS factor
    FROM (SELECT unnest(['churn_share', 'avg_purchases', 'avg_spent']) AS measure)
)
SELECT measure, factor, count(x) AS countries,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM wanted LEFT JOIN (FROM measured JOIN factors USING (country)) USING (measure, factor)
GROUP BY ALL
