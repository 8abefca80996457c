WITH loaded (table_name, row_count) AS (
    SELECT 'store_customer', count(*) FROM store_customer
    UNION ALL SELECT 'invoice', count(*) FROM invoice
    UNION ALL SELECT 'invoice_line', count(*) FROM invoice_line
    UNION ALL SELECT 'track', count(*) FROM track
    UNION ALL SELECT 'album', count(*) FROM album
    UNION ALL SELECT 'artist', count(*) FROM artist
    UNION ALL SELECT 'genre', count(*) FROM genre
    UNION ALL SELECT 'playlist', count(*) FROM playlist
)
SELECT table_name, string_agg(lower(column_name), ',' ORDER BY ordinal_position) AS column_names,
       row_count
FROM loaded JOIN information_schema.columns USING (table_name)
GROUP BY ALL
