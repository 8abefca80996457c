WITH albums AS (
    SELECT *, if(artist_id NOT IN (SELECT artist_id FROM artist WHERE artist_id IS NOT NULL)
                 AND artist_id IS NOT NULL, 'orphan', 'kept') AS outcome
    FROM album
), tracks AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY track_id) > 1 THEN 'copy'
                   WHEN album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM album)
                     OR genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genre)
                       THEN 'orphan'
                   WHEN album_id IN (SELECT album_id FROM albums WHERE outcome <> 'kept')
                       THEN 'parent_rejected'
                   ELSE 'kept' END AS outcome
    FROM track
), invoices AS (
    SELECT *, CASE WHEN invoice_date IS NULL OR total IS NULL THEN 'missing_value'
                   WHEN customer_id NOT IN (SELECT customer_id FROM store_customer)
                       AND customer_id IS NOT NULL THEN 'orphan'
                   ELSE 'kept' END AS outcome
    FROM invoice
), lines AS (
    SELECT *, CASE WHEN invoice_id + track_id + unit_price + quantity IS NULL THEN 'missing_value'
                   WHEN invoice_id NOT IN (SELECT invoice_id FROM invoice)
                     OR track_id NOT IN (SELECT track_id FROM track) THEN 'orphan'
                   WHEN invoice_id IN (SELECT invoice_id FROM invoices WHERE outcome = 'kept')
                    AND track_id IN (SELECT track_id FROM tracks WHERE outcome = 'kept') THEN 'kept'
                   ELSE 'parent_rejected' END AS outcome
    FROM invoice_line
), judged (table_name, outcome, id, amount) AS (
    SELECT 'invoice_line', outcome, invoice_id, unit_price * quantity FROM lines
    UNION ALL SELECT 'invoice', outcome, invoice_id, total FROM invoices
    UNION ALL SELECT 'track', outcome, track_id, NULL FROM tracks
    UNION ALL SELECT 'album', outcome, album_id, NULL FROM albums
    UNION ALL SELECT 'artist', if(artist_id IS NULL, 'missing_value', 'kept'), artist_id, NULL
              FROM artist
    UNION ALL SELECT 'genre', 'kept', genre_id, NULL FROM genre
    UNION ALL SELECT 'store_customer', 'kept', customer_id, NULL FROM store_customer
)
SELECT table_name, outcome, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       sum(amount)::DECIMAL(20, 2) AS amount
FROM judged
GROUP BY ALL
