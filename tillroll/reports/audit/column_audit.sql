-- Every cell as text, counted per column.
WITH cells (table_name, column_name, cell) AS (
    SELECT 'store_customer', * FROM (SELECT COLUMNS(*)::VARCHAR FROM store_customer)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'invoice', * FROM (SELECT COLUMNS(*)::VARCHAR FROM invoice)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'invoice_line', * FROM (SELECT COLUMNS(*)::VARCHAR FROM invoice_line)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'track', * FROM (SELECT COLUMNS(*)::VARCHAR FROM track)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'album', * FROM (SELECT COLUMNS(*)::VARCHAR FROM album)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'artist', * FROM (SELECT COLUMNS(*)::VARCHAR FROM artist)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'genre', * FROM (SELECT COLUMNS(*)::VARCHAR FROM genre)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'playlist', * FROM (SELECT COLUMNS(*)::VARCHAR FROM playlist)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), sizes (table_name, row_count, distinct_rows) AS (
    SELECT 'store_customer', count(*), count(DISTINCT t) FROM store_customer t
    UNION ALL SELECT 'invoice', count(*), count(DISTINCT t) FROM invoice t
    UNION ALL SELECT 'invoice_line', count(*), count(DISTINCT t) FROM invoice_line t
    UNION ALL SELECT 'track', count(*), count(DISTINCT t) FROM track t
    UNION ALL SELECT 'album', count(*), count(DISTINCT t) FROM album t
    UNION ALL SELECT 'artist', count(*), count(DISTINCT t) FROM artist t
    UNION ALL SELECT 'genre', count(*), count(DISTINCT t) FROM genre t
    UNION ALL SELECT 'playlist', count(*), count(DISTINCT t) FROM playlist t
)
SELECT table_name, column_name, row_count, row_count - distinct_rows AS surplus_rows,
       row_count - count(cell) AS null_count,
       count(*) FILTER (replace(cell, ' ', '') = '') AS blank_count,
       count(DISTINCT cell) AS distinct_count
FROM sizes
JOIN information_schema.columns USING (table_name)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count, distinct_rows
