WITH sold AS (
    SELECT genre_id, sum(unit_price * quantity)::DECIMAL(20, 2) AS total_sales
    FROM invoice_line
    JOIN (SELECT DISTINCT * FROM track) USING (track_id)
    JOIN invoice USING (invoice_id)
    JOIN store_customer USING (customer_id)
    WHERE country = 'USA'
    GROUP BY ALL
)
-- Cutting a quotient to three places and rounding that to two is exact; floats are not.
SELECT name AS genre_name, total_sales,
       ((total_sales * 10000000)::BIGINT // nullif((sum(total_sales) OVER () * 100)::BIGINT, 0)
        * 0.001)::DECIMAL(20, 2) AS sales_percentage
FROM sold JOIN genre USING (genre_id)
ORDER BY total_sales DESC NULLS LAST, genre_id
