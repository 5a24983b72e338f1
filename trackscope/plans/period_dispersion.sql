-- Variance, std, IQR, cv, mean and row count per period and feature with at least two values.
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, CAST(CAST(floor(year / 5) * 5 AS INTEGER) AS VARCHAR) || '-' || CAST(least(CAST(floor(year / 5) * 5 AS INTEGER) + 4, 2025) AS VARCHAR) AS period_label, 'acousticness' AS feature,
    var_samp(acousticness) AS variance, stddev_samp(acousticness) AS std,
    quantile_cont(acousticness, 0.75) - quantile_cont(acousticness, 0.25) AS iqr,
    CASE WHEN avg(acousticness) = 0 THEN 0.0 ELSE stddev_samp(acousticness) / avg(acousticness) END AS cv,
    avg(acousticness) AS mean, count(*) AS track_count
FROM clean_tracks GROUP BY 1, 2 HAVING count(acousticness) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, CAST(CAST(floor(year / 5) * 5 AS INTEGER) AS VARCHAR) || '-' || CAST(least(CAST(floor(year / 5) * 5 AS INTEGER) + 4, 2025) AS VARCHAR) AS period_label, 'danceability' AS feature,
    var_samp(danceability) AS variance, stddev_samp(danceability) AS std,
    quantile_cont(danceability, 0.75) - quantile_cont(danceability, 0.25) AS iqr,
    CASE WHEN avg(danceability) = 0 THEN 0.0 ELSE stddev_samp(danceability) / avg(danceability) END AS cv,
    avg(danceability) AS mean, count(*) AS track_count
FROM clean_tracks GROUP BY 1, 2 HAVING count(danceability) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, CAST(CAST(floor(year / 5) * 5 AS INTEGER) AS VARCHAR) || '-' || CAST(least(CAST(floor(year / 5) * 5 AS INTEGER) + 4, 2025) AS VARCHAR) AS period_label, 'energy' AS feature,
    var_samp(energy) AS variance, stddev_samp(energy) AS std,
    quantile_cont(energy, 0.75) - quantile_cont(energy, 0.25) AS iqr,
    CASE WHEN avg(energy) = 0 THEN 0.0 ELSE stddev_samp(energy) / avg(energy) END AS cv,
    avg(energy) AS mean, count(*) AS track_count
FROM clean_tracks GROUP BY 1, 2 HAVING count(energy) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, CAST(CAST(floor(year / 5) * 5 AS INTEGER) AS VARCHAR) || '-' || CAST(least(CAST(floor(year / 5) * 5 AS INTEGER) + 4, 2025) AS VARCHAR) AS period_label, 'instrumentalness' AS feature,
    var_samp(instrumentalness) AS variance, stddev_samp(instrumentalness) AS std,
    quantile_cont(instrumentalness, 0.75) - quantile_cont(instrumentalness, 0.25) AS iqr,
    CASE WHEN avg(instrumentalness) = 0 THEN 0.0 ELSE stddev_samp(instrumentalness) / avg(instrumentalness) END AS cv,
    avg(instrumentalness) AS mean, count(*) AS track_count
FROM clean_tracks GROUP BY 1, 2 HAVING count(instrumentalness) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, CAST(CAST(floor(year / 5) * 5 AS INTEGER) AS VARCHAR) || '-' || CAST(least(CAST(floor(year / 5) * 5 AS INTEGER) + 4, 2025) AS VARCHAR) AS period_label, 'liveness' AS feature,
    var_samp(liveness) AS variance, stddev_samp(liveness) AS std,
    quantile_cont(liveness, 0.75) - quantile_cont(liveness, 0.25) AS iqr,
    CASE WHEN avg(liveness) = 0 THEN 0.0 ELSE stddev_samp(liveness) / avg(liveness) END AS cv,
    avg(liveness) AS mean, count(*) AS track_count
FROM clean_tracks GROUP BY 1, 2 HAVING count(liveness) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, CAST(CAST(floor(year / 5) * 5 AS INTEGER) AS VARCHAR) || '-' || CAST(least(CAST(floor(year / 5) * 5 AS INTEGER) + 4, 2025) AS VARCHAR) AS period_label, 'loudness' AS feature,
    var_samp(loudness) AS variance, stddev_samp(loudness) AS std,
    quantile_cont(loudness, 0.75) - quantile_cont(loudness, 0.25) AS iqr,
    CASE WHEN avg(loudness) = 0 THEN 0.0 ELSE stddev_samp(loudness) / avg(loudness) END AS cv,
    avg(loudness) AS mean, count(*) AS track_count
FROM clean_tracks GROUP BY 1, 2 HAVING count(loudness) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, CAST(CAST(floor(year / 5) * 5 AS INTEGER) AS VARCHAR) || '-' || CAST(least(CAST(floor(year / 5) * 5 AS INTEGER) + 4, 2025) AS VARCHAR) AS period_label, 'speechiness' AS feature,
    var_samp(speechiness) AS variance, stddev_samp(speechiness) AS std,
    quantile_cont(speechiness, 0.75) - quantile_cont(speechiness, 0.25) AS iqr,
    CASE WHEN avg(speechiness) = 0 THEN 0.0 ELSE stddev_samp(speechiness) / avg(speechiness) END AS cv,
    avg(speechiness) AS mean, count(*) AS track_count
FROM clean_tracks GROUP BY 1, 2 HAVING count(speechiness) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, CAST(CAST(floor(year / 5) * 5 AS INTEGER) AS VARCHAR) || '-' || CAST(least(CAST(floor(year / 5) * 5 AS INTEGER) + 4, 2025) AS VARCHAR) AS period_label, 'tempo' AS feature,
    var_samp(tempo) AS variance, stddev_samp(tempo) AS std,
    quantile_cont(tempo, 0.75) - quantile_cont(tempo, 0.25) AS iqr,
    CASE WHEN avg(tempo) = 0 THEN 0.0 ELSE stddev_samp(tempo) / avg(tempo) END AS cv,
    avg(tempo) AS mean, count(*) AS track_count
FROM clean_tracks GROUP BY 1, 2 HAVING count(tempo) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, CAST(CAST(floor(year / 5) * 5 AS INTEGER) AS VARCHAR) || '-' || CAST(least(CAST(floor(year / 5) * 5 AS INTEGER) + 4, 2025) AS VARCHAR) AS period_label, 'valence' AS feature,
    var_samp(valence) AS variance, stddev_samp(valence) AS std,
    quantile_cont(valence, 0.75) - quantile_cont(valence, 0.25) AS iqr,
    CASE WHEN avg(valence) = 0 THEN 0.0 ELSE stddev_samp(valence) / avg(valence) END AS cv,
    avg(valence) AS mean, count(*) AS track_count
FROM clean_tracks GROUP BY 1, 2 HAVING count(valence) >= 2
