WITH home AS (
    SELECT track_id, unit_price * quantity AS amount
    FROM invoice_line JOIN invoice USING (invoice_id)
    WHERE billing_country = 'USA'
), song AS (
    SELECT track_id, album_id, genre_id, coalesce(sum(amount), 0) AS sales
    FROM (SELECT DISTINCT * FROM track) LEFT JOIN home USING (track_id)
    GROUP BY ALL
), scored AS (
    SELECT album_id, genre_id,
           sum(sales) OVER (PARTITION BY genre_id) AS of_genre,
           sum(sales) OVER (PARTITION BY album_id) AS of_album
    FROM song
), candidate AS (
    SELECT album_id, max(of_genre)::DECIMAL(20, 2) AS genre_sales,
           max(of_album)::DECIMAL(20, 2) AS album_sales
    FROM scored JOIN genre USING (genre_id)
    GROUP BY ALL
), labelled AS (
    SELECT album_id, first(label_name ORDER BY sent_at DESC, notice_id DESC) AS label_name
    FROM album_release WHERE label_name IS NOT NULL
    GROUP BY ALL
)
SELECT label_name,
       row_number() OVER (
           PARTITION BY label_name ORDER BY genre_sales DESC, album_sales DESC, album_id
       ) AS promo_rank,
       album_id, title, genre_sales, album_sales
FROM candidate JOIN labelled USING (album_id) JOIN album USING (album_id)
QUALIFY promo_rank <= 3
