FROM (
    SELECT 'playlist' AS table_name, playlist_id AS id, name FROM playlist
    UNION ALL
    SELECT 'artist', artist_id, name FROM artist
)
WHERE id IS NULL OR name IS NULL
