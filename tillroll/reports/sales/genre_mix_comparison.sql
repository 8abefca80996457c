WITH sold AS (
    SELECT country, genre_id, sum(unit_price * quantity) AS sales
    FROM invoice_line
    JOIN (SELECT DISTINCT track_id, genre_id FROM track) USING (track_id)
    JOIN genre USING (genre_id)
    JOIN invoice USING (invoice_id)
    JOIN store_customer USING (customer_id)
    WHERE country IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT country, unnest((SELECT list(genre_id) FROM genre)) AS genre_id
    FROM (SELECT DISTINCT country FROM sold)
), mix AS (
    SELECT country, genre_id, coalesce(sales, 0)::DECIMAL(20, 2) AS total_sales,
           total_sales::DOUBLE / nullif(sum(sales) OVER (PARTITION BY country), 0) AS sales_share
    FROM grid LEFT JOIN sold USING (country, genre_id)
), home AS (
    SELECT genre_id, sales_share AS home_share FROM mix WHERE country = 'USA'
)
SELECT country, genre_id, name AS genre_name, total_sales, sales_share, home_share,
       sales_share / nullif(home_share, 0) AS taste_index
FROM mix JOIN genre USING (genre_id) LEFT JOIN home USING (genre_id)
WHERE country <> 'USA'
