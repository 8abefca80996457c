SELECT table_name, id, coalesce(min(name), 'Unknown') AS name
FROM (
    SELECT 'track' AS table_name, track_id AS id, name FROM track
    UNION ALL SELECT 'playlist', playlist_id, name FROM playlist
    UNION ALL SELECT 'artist', artist_id, name FROM artist
)
WHERE id IS NOT NULL
GROUP BY table_name, id
