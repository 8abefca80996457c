WITH labelled AS (
    SELECT *, min(invoice_date) OVER (PARTITION BY customer_id)
                  >= max(invoice_date) OVER () - INTERVAL 6 MONTH AS is_new
    FROM invoice
), buyer AS (
    SELECT is_new, count(*) AS n, sum(total) AS spent,
           round((spent * 10000000)::BIGINT // count(total) * 0.0000001, 6) AS per_order,
           round(count(track_id) * 10000000 // n * 0.0000001, 6) AS basket
    FROM labelled JOIN invoice_line USING (invoice_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, is_new
)
SELECT if(is_new, 'New Customer', 'Long-Term Customer') AS customer_type,
       ((sum(n) * 1000)::BIGINT // count(n) * 0.001)::DECIMAL(20, 2) AS avg_purchases,
       ((sum(spent) * 1000)::BIGINT // count(spent) * 0.001)::DECIMAL(20, 2) AS avg_spent,
       ((sum(per_order) * 1000000)::BIGINT // count(per_order) * 0.000001)::DECIMAL(20, 2)
           AS avg_order_value,
       ((sum(basket) * 1000000)::BIGINT // count(basket) * 0.000001)::DECIMAL(20, 2)
           AS avg_basket_size
FROM buyer
GROUP BY customer_type
