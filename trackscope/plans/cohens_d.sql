-- Cohen's d between the eras with pooled population variances, and its size class.
SELECT feature, d AS cohens_d,
  CASE WHEN abs(d) < 0.2 THEN 'Negligible' WHEN abs(d) < 0.5 THEN 'Small' WHEN abs(d) < 0.8 THEN 'Medium' ELSE 'Large' END AS effect_size
FROM (
SELECT 'acousticness' AS feature, (avg(acousticness) FILTER (WHERE year < 2010) - avg(acousticness) FILTER (WHERE year >= 2010))
        / sqrt(((count(acousticness) FILTER (WHERE year < 2010) - 1) * var_pop(acousticness) FILTER (WHERE year < 2010)
              + (count(acousticness) FILTER (WHERE year >= 2010) - 1) * var_pop(acousticness) FILTER (WHERE year >= 2010))
             / (count(acousticness) FILTER (WHERE year < 2010) + count(acousticness) FILTER (WHERE year >= 2010) - 2)) AS d FROM clean_tracks
UNION ALL
SELECT 'danceability' AS feature, (avg(danceability) FILTER (WHERE year < 2010) - avg(danceability) FILTER (WHERE year >= 2010))
        / sqrt(((count(danceability) FILTER (WHERE year < 2010) - 1) * var_pop(danceability) FILTER (WHERE year < 2010)
              + (count(danceability) FILTER (WHERE year >= 2010) - 1) * var_pop(danceability) FILTER (WHERE year >= 2010))
             / (count(danceability) FILTER (WHERE year < 2010) + count(danceability) FILTER (WHERE year >= 2010) - 2)) AS d FROM clean_tracks
UNION ALL
SELECT 'energy' AS feature, (avg(energy) FILTER (WHERE year < 2010) - avg(energy) FILTER (WHERE year >= 2010))
        / sqrt(((count(energy) FILTER (WHERE year < 2010) - 1) * var_pop(energy) FILTER (WHERE year < 2010)
              + (count(energy) FILTER (WHERE year >= 2010) - 1) * var_pop(energy) FILTER (WHERE year >= 2010))
             / (count(energy) FILTER (WHERE year < 2010) + count(energy) FILTER (WHERE year >= 2010) - 2)) AS d FROM clean_tracks
UNION ALL
SELECT 'instrumentalness' AS feature, (avg(instrumentalness) FILTER (WHERE year < 2010) - avg(instrumentalness) FILTER (WHERE year >= 2010))
        / sqrt(((count(instrumentalness) FILTER (WHERE year < 2010) - 1) * var_pop(instrumentalness) FILTER (WHERE year < 2010)
              + (count(instrumentalness) FILTER (WHERE year >= 2010) - 1) * var_pop(instrumentalness) FILTER (WHERE year >= 2010))
             / (count(instrumentalness) FILTER (WHERE year < 2010) + count(instrumentalness) FILTER (WHERE year >= 2010) - 2)) AS d FROM clean_tracks
UNION ALL
SELECT 'liveness' AS feature, (avg(liveness) FILTER (WHERE year < 2010) - avg(liveness) FILTER (WHERE year >= 2010))
        / sqrt(((count(liveness) FILTER (WHERE year < 2010) - 1) * var_pop(liveness) FILTER (WHERE year < 2010)
              + (count(liveness) FILTER (WHERE year >= 2010) - 1) * var_pop(liveness) FILTER (WHERE year >= 2010))
             / (count(liveness) FILTER (WHERE year < 2010) + count(liveness) FILTER (WHERE year >= 2010) - 2)) AS d FROM clean_tracks
UNION ALL
SELECT 'loudness' AS feature, (avg(loudness) FILTER (WHERE year < 2010) - avg(loudness) FILTER (WHERE year >= 2010))
        / sqrt(((count(loudness) FILTER (WHERE year < 2010) - 1) * var_pop(loudness) FILTER (WHERE year < 2010)
              + (count(loudness) FILTER (WHERE year >= 2010) - 1) * var_pop(loudness) FILTER (WHERE year >= 2010))
             / (count(loudness) FILTER (WHERE year < 2010) + count(loudness) FILTER (WHERE year >= 2010) - 2)) AS d FROM clean_tracks
UNION ALL
SELECT 'speechiness' AS feature, (avg(speechiness) FILTER (WHERE year < 2010) - avg(speechiness) FILTER (WHERE year >= 2010))
        / sqrt(((count(speechiness) FILTER (WHERE year < 2010) - 1) * var_pop(speechiness) FILTER (WHERE year < 2010)
              + (count(speechiness) FILTER (WHERE year >= 2010) - 1) * var_pop(speechiness) FILTER (WHERE year >= 2010))
             / (count(speechiness) FILTER (WHERE year < 2010) + count(speechiness) FILTER (WHERE year >= 2010) - 2)) AS d FROM clean_tracks
UNION ALL
SELECT 'tempo' AS feature, (avg(tempo) FILTER (WHERE year < 2010) - avg(tempo) FILTER (WHERE year >= 2010))
        / sqrt(((count(tempo) FILTER (WHERE year < 2010) - 1) * var_pop(tempo) FILTER (WHERE year < 2010)
              + (count(tempo) FILTER (WHERE year >= 2010) - 1) * var_pop(tempo) FILTER (WHERE year >= 2010))
             / (count(tempo) FILTER (WHERE year < 2010) + count(tempo) FILTER (WHERE year >= 2010) - 2)) AS d FROM clean_tracks
UNION ALL
SELECT 'valence' AS feature, (avg(valence) FILTER (WHERE year < 2010) - avg(valence) FILTER (WHERE year >= 2010))
        / sqrt(((count(valence) FILTER (WHERE year < 2010) - 1) * var_pop(valence) FILTER (WHERE year < 2010)
              + (count(valence) FILTER (WHERE year >= 2010) - 1) * var_pop(valence) FILTER (WHERE year >= 2010))
             / (count(valence) FILTER (WHERE year < 2010) + count(valence) FILTER (WHERE year >= 2010) - 2)) AS d FROM clean_tracks
)
