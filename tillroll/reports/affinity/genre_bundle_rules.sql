WITH held AS (
    SELECT invoice_id, genre_id, count(*) OVER (PARTITION BY genre_id) AS holders
    FROM invoice_line JOIN track USING (track_id) JOIN genre USING (genre_id)
    WHERE invoice_id IS NOT NULL
    GROUP BY invoice_id, genre_id
)
SELECT this.genre_id, that.genre_id AS with_genre_id, count(*) AS shared_baskets,
       shared_baskets / (SELECT count(DISTINCT invoice_id) FROM held) AS support,
       shared_baskets / this.holders AS confidence,
       confidence / (that.holders / (SELECT count(DISTINCT invoice_id) FROM held)) AS lift
FROM held this JOIN held that USING (invoice_id)
WHERE this.genre_id <> that.genre_id
GROUP BY this.genre_id, this.holders, that.genre_id, that.holders
