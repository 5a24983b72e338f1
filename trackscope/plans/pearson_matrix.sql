-- Pearson matrix of the nine features on rows complete in all of them.
SELECT 'acousticness' AS feature_1, 'acousticness' AS feature_2, CASE WHEN var_pop(acousticness) > 0 THEN 1.0 END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'acousticness' AS feature_1, 'danceability' AS feature_2, CASE WHEN var_pop(acousticness) > 0 AND var_pop(danceability) > 0 THEN corr(acousticness, danceability) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'acousticness' AS feature_1, 'energy' AS feature_2, CASE WHEN var_pop(acousticness) > 0 AND var_pop(energy) > 0 THEN corr(acousticness, energy) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'acousticness' AS feature_1, 'instrumentalness' AS feature_2, CASE WHEN var_pop(acousticness) > 0 AND var_pop(instrumentalness) > 0 THEN corr(acousticness, instrumentalness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'acousticness' AS feature_1, 'liveness' AS feature_2, CASE WHEN var_pop(acousticness) > 0 AND var_pop(liveness) > 0 THEN corr(acousticness, liveness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'acousticness' AS feature_1, 'loudness' AS feature_2, CASE WHEN var_pop(acousticness) > 0 AND var_pop(loudness) > 0 THEN corr(acousticness, loudness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'acousticness' AS feature_1, 'speechiness' AS feature_2, CASE WHEN var_pop(acousticness) > 0 AND var_pop(speechiness) > 0 THEN corr(acousticness, speechiness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'acousticness' AS feature_1, 'tempo' AS feature_2, CASE WHEN var_pop(acousticness) > 0 AND var_pop(tempo) > 0 THEN corr(acousticness, tempo) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'acousticness' AS feature_1, 'valence' AS feature_2, CASE WHEN var_pop(acousticness) > 0 AND var_pop(valence) > 0 THEN corr(acousticness, valence) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'danceability' AS feature_1, 'acousticness' AS feature_2, CASE WHEN var_pop(danceability) > 0 AND var_pop(acousticness) > 0 THEN corr(danceability, acousticness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'danceability' AS feature_1, 'danceability' AS feature_2, CASE WHEN var_pop(danceability) > 0 THEN 1.0 END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'danceability' AS feature_1, 'energy' AS feature_2, CASE WHEN var_pop(danceability) > 0 AND var_pop(energy) > 0 THEN corr(danceability, energy) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'danceability' AS feature_1, 'instrumentalness' AS feature_2, CASE WHEN var_pop(danceability) > 0 AND var_pop(instrumentalness) > 0 THEN corr(danceability, instrumentalness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'danceability' AS feature_1, 'liveness' AS feature_2, CASE WHEN var_pop(danceability) > 0 AND var_pop(liveness) > 0 THEN corr(danceability, liveness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'danceability' AS feature_1, 'loudness' AS feature_2, CASE WHEN var_pop(danceability) > 0 AND var_pop(loudness) > 0 THEN corr(danceability, loudness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'danceability' AS feature_1, 'speechiness' AS feature_2, CASE WHEN var_pop(danceability) > 0 AND var_pop(speechiness) > 0 THEN corr(danceability, speechiness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'danceability' AS feature_1, 'tempo' AS feature_2, CASE WHEN var_pop(danceability) > 0 AND var_pop(tempo) > 0 THEN corr(danceability, tempo) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'danceability' AS feature_1, 'valence' AS feature_2, CASE WHEN var_pop(danceability) > 0 AND var_pop(valence) > 0 THEN corr(danceability, valence) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'energy' AS feature_1, 'acousticness' AS feature_2, CASE WHEN var_pop(energy) > 0 AND var_pop(acousticness) > 0 THEN corr(energy, acousticness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'energy' AS feature_1, 'danceability' AS feature_2, CASE WHEN var_pop(energy) > 0 AND var_pop(danceability) > 0 THEN corr(energy, danceability) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'energy' AS feature_1, 'energy' AS feature_2, CASE WHEN var_pop(energy) > 0 THEN 1.0 END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'energy' AS feature_1, 'instrumentalness' AS feature_2, CASE WHEN var_pop(energy) > 0 AND var_pop(instrumentalness) > 0 THEN corr(energy, instrumentalness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'energy' AS feature_1, 'liveness' AS feature_2, CASE WHEN var_pop(energy) > 0 AND var_pop(liveness) > 0 THEN corr(energy, liveness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'energy' AS feature_1, 'loudness' AS feature_2, CASE WHEN var_pop(energy) > 0 AND var_pop(loudness) > 0 THEN corr(energy, loudness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'energy' AS feature_1, 'speechiness' AS feature_2, CASE WHEN var_pop(energy) > 0 AND var_pop(speechiness) > 0 THEN corr(energy, speechiness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'energy' AS feature_1, 'tempo' AS feature_2, CASE WHEN var_pop(energy) > 0 AND var_pop(tempo) > 0 THEN corr(energy, tempo) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'energy' AS feature_1, 'valence' AS feature_2, CASE WHEN var_pop(energy) > 0 AND var_pop(valence) > 0 THEN corr(energy, valence) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'instrumentalness' AS feature_1, 'acousticness' AS feature_2, CASE WHEN var_pop(instrumentalness) > 0 AND var_pop(acousticness) > 0 THEN corr(instrumentalness, acousticness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'instrumentalness' AS feature_1, 'danceability' AS feature_2, CASE WHEN var_pop(instrumentalness) > 0 AND var_pop(danceability) > 0 THEN corr(instrumentalness, danceability) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'instrumentalness' AS feature_1, 'energy' AS feature_2, CASE WHEN var_pop(instrumentalness) > 0 AND var_pop(energy) > 0 THEN corr(instrumentalness, energy) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'instrumentalness' AS feature_1, 'instrumentalness' AS feature_2, CASE WHEN var_pop(instrumentalness) > 0 THEN 1.0 END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'instrumentalness' AS feature_1, 'liveness' AS feature_2, CASE WHEN var_pop(instrumentalness) > 0 AND var_pop(liveness) > 0 THEN corr(instrumentalness, liveness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'instrumentalness' AS feature_1, 'loudness' AS feature_2, CASE WHEN var_pop(instrumentalness) > 0 AND var_pop(loudness) > 0 THEN corr(instrumentalness, loudness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'instrumentalness' AS feature_1, 'speechiness' AS feature_2, CASE WHEN var_pop(instrumentalness) > 0 AND var_pop(speechiness) > 0 THEN corr(instrumentalness, speechiness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'instrumentalness' AS feature_1, 'tempo' AS feature_2, CASE WHEN var_pop(instrumentalness) > 0 AND var_pop(tempo) > 0 THEN corr(instrumentalness, tempo) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'instrumentalness' AS feature_1, 'valence' AS feature_2, CASE WHEN var_pop(instrumentalness) > 0 AND var_pop(valence) > 0 THEN corr(instrumentalness, valence) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'liveness' AS feature_1, 'acousticness' AS feature_2, CASE WHEN var_pop(liveness) > 0 AND var_pop(acousticness) > 0 THEN corr(liveness, acousticness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'liveness' AS feature_1, 'danceability' AS feature_2, CASE WHEN var_pop(liveness) > 0 AND var_pop(danceability) > 0 THEN corr(liveness, danceability) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'liveness' AS feature_1, 'energy' AS feature_2, CASE WHEN var_pop(liveness) > 0 AND var_pop(energy) > 0 THEN corr(liveness, energy) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'liveness' AS feature_1, 'instrumentalness' AS feature_2, CASE WHEN var_pop(liveness) > 0 AND var_pop(instrumentalness) > 0 THEN corr(liveness, instrumentalness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'liveness' AS feature_1, 'liveness' AS feature_2, CASE WHEN var_pop(liveness) > 0 THEN 1.0 END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'liveness' AS feature_1, 'loudness' AS feature_2, CASE WHEN var_pop(liveness) > 0 AND var_pop(loudness) > 0 THEN corr(liveness, loudness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'liveness' AS feature_1, 'speechiness' AS feature_2, CASE WHEN var_pop(liveness) > 0 AND var_pop(speechiness) > 0 THEN corr(liveness, speechiness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'liveness' AS feature_1, 'tempo' AS feature_2, CASE WHEN var_pop(liveness) > 0 AND var_pop(tempo) > 0 THEN corr(liveness, tempo) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'liveness' AS feature_1, 'valence' AS feature_2, CASE WHEN var_pop(liveness) > 0 AND var_pop(valence) > 0 THEN corr(liveness, valence) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'loudness' AS feature_1, 'acousticness' AS feature_2, CASE WHEN var_pop(loudness) > 0 AND var_pop(acousticness) > 0 THEN corr(loudness, acousticness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'loudness' AS feature_1, 'danceability' AS feature_2, CASE WHEN var_pop(loudness) > 0 AND var_pop(danceability) > 0 THEN corr(loudness, danceability) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'loudness' AS feature_1, 'energy' AS feature_2, CASE WHEN var_pop(loudness) > 0 AND var_pop(energy) > 0 THEN corr(loudness, energy) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'loudness' AS feature_1, 'instrumentalness' AS feature_2, CASE WHEN var_pop(loudness) > 0 AND var_pop(instrumentalness) > 0 THEN corr(loudness, instrumentalness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'loudness' AS feature_1, 'liveness' AS feature_2, CASE WHEN var_pop(loudness) > 0 AND var_pop(liveness) > 0 THEN corr(loudness, liveness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'loudness' AS feature_1, 'loudness' AS feature_2, CASE WHEN var_pop(loudness) > 0 THEN 1.0 END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'loudness' AS feature_1, 'speechiness' AS feature_2, CASE WHEN var_pop(loudness) > 0 AND var_pop(speechiness) > 0 THEN corr(loudness, speechiness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'loudness' AS feature_1, 'tempo' AS feature_2, CASE WHEN var_pop(loudness) > 0 AND var_pop(tempo) > 0 THEN corr(loudness, tempo) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'loudness' AS feature_1, 'valence' AS feature_2, CASE WHEN var_pop(loudness) > 0 AND var_pop(valence) > 0 THEN corr(loudness, valence) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'speechiness' AS feature_1, 'acousticness' AS feature_2, CASE WHEN var_pop(speechiness) > 0 AND var_pop(acousticness) > 0 THEN corr(speechiness, acousticness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'speechiness' AS feature_1, 'danceability' AS feature_2, CASE WHEN var_pop(speechiness) > 0 AND var_pop(danceability) > 0 THEN corr(speechiness, danceability) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'speechiness' AS feature_1, 'energy' AS feature_2, CASE WHEN var_pop(speechiness) > 0 AND var_pop(energy) > 0 THEN corr(speechiness, energy) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'speechiness' AS feature_1, 'instrumentalness' AS feature_2, CASE WHEN var_pop(speechiness) > 0 AND var_pop(instrumentalness) > 0 THEN corr(speechiness, instrumentalness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'speechiness' AS feature_1, 'liveness' AS feature_2, CASE WHEN var_pop(speechiness) > 0 AND var_pop(liveness) > 0 THEN corr(speechiness, liveness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'speechiness' AS feature_1, 'loudness' AS feature_2, CASE WHEN var_pop(speechiness) > 0 AND var_pop(loudness) > 0 THEN corr(speechiness, loudness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'speechiness' AS feature_1, 'speechiness' AS feature_2, CASE WHEN var_pop(speechiness) > 0 THEN 1.0 END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'speechiness' AS feature_1, 'tempo' AS feature_2, CASE WHEN var_pop(speechiness) > 0 AND var_pop(tempo) > 0 THEN corr(speechiness, tempo) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'speechiness' AS feature_1, 'valence' AS feature_2, CASE WHEN var_pop(speechiness) > 0 AND var_pop(valence) > 0 THEN corr(speechiness, valence) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'tempo' AS feature_1, 'acousticness' AS feature_2, CASE WHEN var_pop(tempo) > 0 AND var_pop(acousticness) > 0 THEN corr(tempo, acousticness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'tempo' AS feature_1, 'danceability' AS feature_2, CASE WHEN var_pop(tempo) > 0 AND var_pop(danceability) > 0 THEN corr(tempo, danceability) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'tempo' AS feature_1, 'energy' AS feature_2, CASE WHEN var_pop(tempo) > 0 AND var_pop(energy) > 0 THEN corr(tempo, energy) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'tempo' AS feature_1, 'instrumentalness' AS feature_2, CASE WHEN var_pop(tempo) > 0 AND var_pop(instrumentalness) > 0 THEN corr(tempo, instrumentalness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'tempo' AS feature_1, 'liveness' AS feature_2, CASE WHEN var_pop(tempo) > 0 AND var_pop(liveness) > 0 THEN corr(tempo, liveness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'tempo' AS feature_1, 'loudness' AS feature_2, CASE WHEN var_pop(tempo) > 0 AND var_pop(loudness) > 0 THEN corr(tempo, loudness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'tempo' AS feature_1, 'speechiness' AS feature_2, CASE WHEN var_pop(tempo) > 0 AND var_pop(speechiness) > 0 THEN corr(tempo, speechiness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'tempo' AS feature_1, 'tempo' AS feature_2, CASE WHEN var_pop(tempo) > 0 THEN 1.0 END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'tempo' AS feature_1, 'valence' AS feature_2, CASE WHEN var_pop(tempo) > 0 AND var_pop(valence) > 0 THEN corr(tempo, valence) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'valence' AS feature_1, 'acousticness' AS feature_2, CASE WHEN var_pop(valence) > 0 AND var_pop(acousticness) > 0 THEN corr(valence, acousticness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'valence' AS feature_1, 'danceability' AS feature_2, CASE WHEN var_pop(valence) > 0 AND var_pop(danceability) > 0 THEN corr(valence, danceability) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'valence' AS feature_1, 'energy' AS feature_2, CASE WHEN var_pop(valence) > 0 AND var_pop(energy) > 0 THEN corr(valence, energy) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'valence' AS feature_1, 'instrumentalness' AS feature_2, CASE WHEN var_pop(valence) > 0 AND var_pop(instrumentalness) > 0 THEN corr(valence, instrumentalness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'valence' AS feature_1, 'liveness' AS feature_2, CASE WHEN var_pop(valence) > 0 AND var_pop(liveness) > 0 THEN corr(valence, liveness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'valence' AS feature_1, 'loudness' AS feature_2, CASE WHEN var_pop(valence) > 0 AND var_pop(loudness) > 0 THEN corr(valence, loudness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'valence' AS feature_1, 'speechiness' AS feature_2, CASE WHEN var_pop(valence) > 0 AND var_pop(speechiness) > 0 THEN corr(valence, speechiness) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'valence' AS feature_1, 'tempo' AS feature_2, CASE WHEN var_pop(valence) > 0 AND var_pop(tempo) > 0 THEN corr(valence, tempo) END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
UNION ALL
SELECT 'valence' AS feature_1, 'valence' AS feature_2, CASE WHEN var_pop(valence) > 0 THEN 1.0 END AS correlation FROM (SELECT * FROM clean_tracks WHERE acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL) AS complete
