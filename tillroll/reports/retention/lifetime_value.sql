WITH buyer AS (
    SELECT customer_id, country, min(invoice_date) AS began, max(invoice_date) AS ended,
           count(DISTINCT invoice_id) AS n, sum(unit_price * quantity)::DECIMAL(20, 2) AS spent
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id, country, began AS first_purchase, ended AS last_purchase,
       n AS total_purchases, spent AS total_spent,
       date_diff('month', began, ended)
           - ((day(ended), ended::TIME) < (day(began), began::TIME))::INT AS tenure_months,
       ((spent * 1000)::BIGINT // n * 0.001)::DECIMAL(20, 2) AS avg_order_value,
       (n * 1000 // nullif(tenure_months, 0) * 0.001)::DECIMAL(20, 2) AS purchase_frequency,
       (tenure_months * purchase_frequency * avg_order_value)::DECIMAL(20, 2) AS estimated_ltv,
       if(ended::DATE < (SELECT max(invoice_date)::DATE - 180 FROM invoice), 'churned', 'active')
           AS churn_status
FROM buyer
ORDER BY estimated_ltv DESC NULLS LAST, customer_id
