WITH line AS (
    SELECT invoice_id, genre_id AS item
    FROM invoice_line JOIN (SELECT DISTINCT * FROM track) USING (track_id)
)
SELECT low.item AS genre_1, high.item AS genre_2, count(*) AS frequency
FROM line low JOIN line high USING (invoice_id)
WHERE low.item < high.item
GROUP BY ALL
