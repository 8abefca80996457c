-- Frequent sets are grown one genre at a time, each with the list of baskets that hold it.
WITH RECURSIVE held AS (
    SELECT DISTINCT invoice_id, genre_id
    FROM invoice_line JOIN track USING (track_id) JOIN genre USING (genre_id)
    WHERE invoice_id IS NOT NULL
), everything AS (
    SELECT count(DISTINCT invoice_id) AS n FROM held
), grown (genre_ids, holders) AS (
    SELECT [genre_id], list(invoice_id) FROM held GROUP BY genre_id
    UNION ALL
    SELECT list_append(genre_ids, genre_id), list(invoice_id)
    FROM (SELECT genre_ids, unnest(holders) AS invoice_id FROM grown) JOIN held USING (invoice_id)
    WHERE genre_id > genre_ids[-1]
    GROUP BY genre_ids, genre_id
    HAVING count(*) >= 5 AND count(*) * 200 >= (SELECT n FROM everything)
)
SELECT genre_ids, len(genre_ids)::INT AS set_size, len(holders) AS baskets,
       len(holders) / (SELECT n FROM everything) AS support
FROM grown
WHERE len(genre_ids) >= 2
