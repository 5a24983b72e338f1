-- Historical (before 2021) gaps in the features and duration take the historical median,
-- else the overall median, else 0; later rows keep their nulls.
WITH m AS (
    SELECT
        median(acousticness) FILTER (WHERE year < 2021) AS acousticness_in, median(acousticness) AS acousticness_all,
        median(danceability) FILTER (WHERE year < 2021) AS danceability_in, median(danceability) AS danceability_all,
        median(energy) FILTER (WHERE year < 2021) AS energy_in, median(energy) AS energy_all,
        median(instrumentalness) FILTER (WHERE year < 2021) AS instrumentalness_in, median(instrumentalness) AS instrumentalness_all,
        median(liveness) FILTER (WHERE year < 2021) AS liveness_in, median(liveness) AS liveness_all,
        median(loudness) FILTER (WHERE year < 2021) AS loudness_in, median(loudness) AS loudness_all,
        median(speechiness) FILTER (WHERE year < 2021) AS speechiness_in, median(speechiness) AS speechiness_all,
        median(tempo) FILTER (WHERE year < 2021) AS tempo_in, median(tempo) AS tempo_all,
        median(valence) FILTER (WHERE year < 2021) AS valence_in, median(valence) AS valence_all,
        median(duration_ms) FILTER (WHERE year < 2021) AS duration_ms_in, median(duration_ms) AS duration_ms_all
    FROM typed_tracks
)
SELECT artists, name,
    CASE WHEN year < 2021 AND t.duration_ms IS NULL THEN coalesce(m.duration_ms_in, m.duration_ms_all, 0.0) ELSE t.duration_ms END AS duration_ms,
    year,
    CASE WHEN year < 2021 AND t.acousticness IS NULL THEN coalesce(m.acousticness_in, m.acousticness_all, 0.0) ELSE t.acousticness END AS acousticness,
    CASE WHEN year < 2021 AND t.danceability IS NULL THEN coalesce(m.danceability_in, m.danceability_all, 0.0) ELSE t.danceability END AS danceability,
    CASE WHEN year < 2021 AND t.energy IS NULL THEN coalesce(m.energy_in, m.energy_all, 0.0) ELSE t.energy END AS energy,
    CASE WHEN year < 2021 AND t.instrumentalness IS NULL THEN coalesce(m.instrumentalness_in, m.instrumentalness_all, 0.0) ELSE t.instrumentalness END AS instrumentalness,
    CASE WHEN year < 2021 AND t.liveness IS NULL THEN coalesce(m.liveness_in, m.liveness_all, 0.0) ELSE t.liveness END AS liveness,
    CASE WHEN year < 2021 AND t.loudness IS NULL THEN coalesce(m.loudness_in, m.loudness_all, 0.0) ELSE t.loudness END AS loudness,
    CASE WHEN year < 2021 AND t.speechiness IS NULL THEN coalesce(m.speechiness_in, m.speechiness_all, 0.0) ELSE t.speechiness END AS speechiness,
    CASE WHEN year < 2021 AND t.tempo IS NULL THEN coalesce(m.tempo_in, m.tempo_all, 0.0) ELSE t.tempo END AS tempo,
    CASE WHEN year < 2021 AND t.valence IS NULL THEN coalesce(m.valence_in, m.valence_all, 0.0) ELSE t.valence END AS valence,
    popularity, line_no
FROM typed_tracks t CROSS JOIN m
