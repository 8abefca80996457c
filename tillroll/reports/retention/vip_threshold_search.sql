WITH buyer AS (
    SELECT sum(unit_price * quantity)::DECIMAL(20, 2) AS spend,
           count(DISTINCT invoice_id)::DECIMAL(20, 2) AS purchases,
           max(invoice_date)::DATE < (SELECT max(invoice_date)::DATE - 180 FROM invoice) AS lost
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    GROUP BY customer_id
), reaching AS (
    SELECT DISTINCT measure, threshold,
           count(*) OVER at_least AS customers, count(*) FILTER (lost) OVER at_least AS churned,
           customers / count(*) OVER (PARTITION BY measure) AS customer_share,
           churned / customers AS churn_share
    FROM buyer UNPIVOT (threshold FOR measure IN (spend, purchases))
    WINDOW at_least AS (PARTITION BY measure ORDER BY threshold DESC)
)
SELECT *, threshold IS NOT DISTINCT FROM
          min(threshold) FILTER (churned = 0) OVER (PARTITION BY measure) AS recommended
FROM reaching
