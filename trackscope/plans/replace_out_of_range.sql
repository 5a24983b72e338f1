-- Historical (before 2021) tempo outside 30..250 and duration outside 10,000..3,600,000 ms take the
-- historical median of the current values (outliers included), else the overall median, else 0.
WITH m AS (
    SELECT
        median(tempo) FILTER (WHERE year < 2021) AS tempo_in, median(tempo) AS tempo_all,
        median(duration_ms) FILTER (WHERE year < 2021) AS duration_in, median(duration_ms) AS duration_all
    FROM typed_tracks
)
SELECT artists, name,
    CASE WHEN year < 2021 AND (duration_ms < 10000 OR duration_ms > 3600000) THEN coalesce(m.duration_in, m.duration_all, 0.0) ELSE duration_ms END AS duration_ms,
    year, acousticness, danceability, energy, instrumentalness, liveness, loudness, speechiness,
    CASE WHEN year < 2021 AND (tempo < 30 OR tempo > 250) THEN coalesce(m.tempo_in, m.tempo_all, 0.0) ELSE tempo END AS tempo,
    valence, popularity, line_no
FROM typed_tracks CROSS JOIN m
