WITH line AS (
    SELECT invoice_id, artist_id AS item
    FROM invoice_line
    JOIN (SELECT DISTINCT * FROM track) USING (track_id)
    JOIN album USING (album_id)
)
SELECT low.item AS artist_1, high.item AS artist_2, count(*) AS frequency
FROM line low JOIN line high USING (invoice_id)
WHERE low.item < high.item
GROUP BY ALL
