WITH RECURSIVE held AS (
    SELECT invoice_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS invoices
    FROM invoice_line
    JOIN track USING (track_id)
    JOIN album USING (album_id)
    JOIN artist USING (artist_id)
    WHERE invoice_id IS NOT NULL
    GROUP BY invoice_id, artist_id
), link AS (
    SELECT this.artist_id, that.artist_id AS partner
    FROM held this JOIN held that USING (invoice_id)
    GROUP BY this.artist_id, this.invoices, that.artist_id, that.invoices
    HAVING count(*) >= 3 AND count(*) * 20 >= this.invoices + that.invoices - count(*)
), reached (artist_id, origin) AS (
    SELECT DISTINCT artist_id, artist_id FROM held
    UNION
    SELECT partner, origin FROM reached JOIN link USING (artist_id) WHERE origin < partner
)
SELECT artist_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY artist_id
