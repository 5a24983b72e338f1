-- Search results whose album date starts with the searched year.
SELECT seq, search_year, id, album.release_date AS release_date
FROM track_payloads
WHERE album.release_date IS NOT NULL AND starts_with(album.release_date, CAST(search_year AS VARCHAR))
