WITH audience AS (
    SELECT customer_id, album_id, count(*) OVER (PARTITION BY album_id) AS buyers
    FROM invoice_line
    JOIN invoice USING (invoice_id)
    JOIN track USING (track_id)
    JOIN album USING (album_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, album_id
)
SELECT low.album_id AS album_1, high.album_id AS album_2, count(*) AS shared_buyers,
       count(*) / (low.buyers + high.buyers - count(*)) AS similarity
FROM audience low JOIN audience high USING (customer_id)
WHERE low.album_id < high.album_id
GROUP BY low.album_id, low.buyers, high.album_id, high.buyers
HAVING shared_buyers >= 3 AND similarity >= 0.3
