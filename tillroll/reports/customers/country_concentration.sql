WITH counted AS (
    SELECT country, count(*) AS total_customers, (sum(count(*)) OVER ())::BIGINT AS everyone,
           (sum(count(*)) OVER (ORDER BY count(*) DESC, country NULLS LAST))::BIGINT AS so_far
    FROM store_customer
    GROUP BY country
)
SELECT country, total_customers,
       (total_customers * 100000 // everyone * 0.001)::DECIMAL(20, 2) AS share_percent,
       (so_far * 100000 // everyone * 0.001)::DECIMAL(20, 2) AS cumulative_percent
FROM counted
ORDER BY so_far
LIMIT 5
