WITH save AS (
    FROM profile_update WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY update_id DESC) = 1
), opening AS (
    FROM save
    WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
    QUALIFY row_number() OVER w = 1
        OR lag(country) OVER w IS DISTINCT FROM country
        OR lag(birth_date) OVER w IS DISTINCT FROM birth_date
        OR lag(gender) OVER w IS DISTINCT FROM gender
), version AS (
    SELECT customer_id, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
           country, birth_date, gender
    FROM opening
)
SELECT version.*, count(invoice_id) AS total_invoices,
       coalesce(sum(total), 0)::DECIMAL(20, 2) AS total_revenue
FROM version LEFT JOIN invoice
    ON invoice.customer_id = version.customer_id
    AND invoice_date >= valid_from AND invoice_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
