-- Unit features clamped to 0..1, loudness to -60..0 and popularity to 0..100; nulls stay null.
SELECT artists, name, duration_ms, year,
    CASE WHEN acousticness < 0 THEN 0.0 WHEN acousticness > 1 THEN 1.0 ELSE acousticness END AS acousticness,
    CASE WHEN danceability < 0 THEN 0.0 WHEN danceability > 1 THEN 1.0 ELSE danceability END AS danceability,
    CASE WHEN energy < 0 THEN 0.0 WHEN energy > 1 THEN 1.0 ELSE energy END AS energy,
    CASE WHEN instrumentalness < 0 THEN 0.0 WHEN instrumentalness > 1 THEN 1.0 ELSE instrumentalness END AS instrumentalness,
    CASE WHEN liveness < 0 THEN 0.0 WHEN liveness > 1 THEN 1.0 ELSE liveness END AS liveness,
    CASE WHEN loudness < -60 THEN -60.0 WHEN loudness > 0 THEN 0.0 ELSE loudness END AS loudness,
    CASE WHEN speechiness < 0 THEN 0.0 WHEN speechiness > 1 THEN 1.0 ELSE speechiness END AS speechiness,
    tempo,
    CASE WHEN valence < 0 THEN 0.0 WHEN valence > 1 THEN 1.0 ELSE valence END AS valence,
    CASE WHEN popularity < 0 THEN 0.0 WHEN popularity > 100 THEN 100.0 ELSE popularity END AS popularity,
    line_no
FROM typed_tracks
