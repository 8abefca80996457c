FROM (SELECT track_id, count(*) AS "count" FROM track GROUP BY ALL)
WHERE "count" >= 2
