SELECT customer_id, country, count(DISTINCT invoice_id) AS total_purchases,
       sum(unit_price * quantity)::DECIMAL(20, 2) AS total_spent,
       if(max(invoice_date)::DATE < (SELECT max(invoice_date)::DATE - 180 FROM invoice),
          'churned', 'active') AS churn_status
FROM invoice_line JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
GROUP BY customer_id, country
ORDER BY churn_status DESC, total_spent DESC NULLS LAST, customer_id
