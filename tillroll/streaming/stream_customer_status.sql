SELECT customer_id, count(*) AS total_purchases, sum(total)::DECIMAL(20, 2) AS total_revenue,
       max(invoice_date) AS last_purchase,
       if(last_purchase < (SELECT max(invoice_date) - INTERVAL 6 MONTH FROM invoice),
          'churned', 'active') AS customer_status
FROM invoice JOIN store_customer USING (customer_id)
GROUP BY customer_id
