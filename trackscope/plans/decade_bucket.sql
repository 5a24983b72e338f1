-- Decade of each complete clean track.
SELECT line_no, CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
       CAST(CAST(floor(year / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS decade_label
FROM clean_tracks WHERE year IS NOT NULL AND acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL
