-- Each invoice leaves out the pairs that make up at most a 20,000th of its own.
WITH line AS (
    SELECT invoice_id, artist_id AS item
    FROM invoice_line
    JOIN (SELECT DISTINCT * FROM track) USING (track_id)
    JOIN album USING (album_id)
), pair AS (
    SELECT invoice_id, low.item AS artist_1, high.item AS artist_2, count(*) AS n
    FROM line low JOIN line high USING (invoice_id)
    WHERE low.item < high.item
    GROUP BY ALL
), basket AS (
    SELECT invoice_id, sum(n) // 20000 AS allowance FROM pair GROUP BY invoice_id
)
SELECT artist_1, artist_2, sum(n)::BIGINT AS frequency
FROM pair JOIN basket USING (invoice_id)
WHERE n > allowance
GROUP BY artist_1, artist_2
HAVING (frequency + (SELECT sum(allowance) FROM basket)) * 10000 >= (SELECT sum(n) FROM pair)
