WITH winner AS (
    SELECT customer_id, first_name, last_name, country, birth_date, gender, update_id
    FROM profile_update
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC
    ) = 1
)
FROM winner
UNION ALL BY NAME
FROM store_customer ANTI JOIN winner USING (customer_id)
