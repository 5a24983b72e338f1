-- Typed study-year rows that have all nine audio features.
SELECT *
FROM typed_tracks
WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL
