WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
), split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT DISTINCT item_id, size, array_to_string(words[first:first + size - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 10) AS size,
                 unnest(range(1, len(words) - least(len(words), 10) + 2)) AS first
          FROM split WHERE is_item AND len(words) > 0)
), document_words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS first
    FROM split WHERE NOT is_item
), document_windows AS (
    SELECT doc_id, first, array_to_string(ahead[1:size], ' ') AS phrase
    FROM (SELECT doc_id, first, list(word) OVER (
              PARTITION BY doc_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
          ) AS ahead FROM document_words),
         (SELECT DISTINCT size FROM item_windows)
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS position
          FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
