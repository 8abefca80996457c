WITH links (child_table, child_column) AS (
    VALUES ('invoice', 'customer_id'), ('invoice_line', 'invoice_id'), ('invoice_line', 'track_id'),
           ('track', 'album_id'), ('track', 'genre_id'), ('album', 'artist_id')
), children (child_table, child_column, id, found) AS (
    SELECT 'invoice', 'customer_id', customer_id,
           customer_id IN (SELECT customer_id FROM store_customer) FROM invoice
    UNION ALL
    SELECT 'invoice_line', 'invoice_id', invoice_id,
           invoice_id IN (SELECT invoice_id FROM invoice) FROM invoice_line
    UNION ALL
    SELECT 'invoice_line', 'track_id', track_id,
           track_id IN (SELECT track_id FROM track) FROM invoice_line
    UNION ALL
    SELECT 'track', 'album_id', album_id, album_id IN (SELECT album_id FROM album) FROM track
    UNION ALL
    SELECT 'track', 'genre_id', genre_id, genre_id IN (SELECT genre_id FROM genre) FROM track
    UNION ALL
    SELECT 'album', 'artist_id', artist_id, artist_id IN (SELECT artist_id FROM artist) FROM album
)
SELECT child_table, child_column,
       count(children.child_table) AS child_rows,
       count(children.child_table) - count(id) AS null_rows,
       count(id) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT id) FILTER (found IS NOT TRUE) AS orphan_ids
FROM links LEFT JOIN children USING (child_table, child_column)
GROUP BY ALL
