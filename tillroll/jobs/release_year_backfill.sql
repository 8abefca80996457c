WITH dated AS (
    SELECT album_id, sent_at, notice_id, try_cast(year_text AS INT) AS released
    FROM album_release
    WHERE regexp_full_match(year_text, ' *[0-9]{4} *')
), winner AS (
    SELECT album_id, first(released ORDER BY sent_at DESC, notice_id DESC) AS ReleaseYear
    FROM dated
    WHERE released BETWEEN 1900 AND year(sent_at)
    GROUP BY album_id
)
SELECT album_id, title, artist_id, ReleaseYear FROM album LEFT JOIN winner USING (album_id)
