-- Display string of each search result's artist list.
SELECT seq,
    CASE WHEN artists IS NULL OR len(artists) = 0 THEN 'Unknown'
         WHEN list_bool_or(list_transform(artists, lambda a: a.name IS NULL)) THEN 'Unknown'
         ELSE array_to_string(list_transform(artists, lambda a: a.name), ', ') END AS artist_names
FROM track_payloads
