WITH buyer AS (
    SELECT min(invoice_date) AS began, max(invoice_date) AS ended,
           count(DISTINCT invoice_id) AS n, sum(unit_price * quantity) AS spent,
           date_diff('month', began, ended)
               - ((day(ended), ended::TIME) < (day(began), began::TIME))::INT AS tenure,
           if(ended::DATE < (SELECT max(invoice_date)::DATE - 180 FROM invoice),
              'churned', 'active') AS churn_status
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    GROUP BY customer_id
)
SELECT churn_status, count(*) AS customers,
       ((sum(n) * 1000)::BIGINT // count(n) * 0.001)::DECIMAL(20, 2) AS avg_purchases,
       ((sum(spent) * 1000)::BIGINT // count(spent) * 0.001)::DECIMAL(20, 2) AS avg_spent,
       ((sum(tenure) * 1000)::BIGINT // count(tenure) * 0.001)::DECIMAL(20, 2) AS avg_tenure_months
FROM buyer
GROUP BY churn_status
