-- Per five-year period: mean, median and sample std of each feature, and the row count.
SELECT
    CAST(floor(year / 5) * 5 AS INTEGER) AS period_start,
    CAST(CAST(floor(year / 5) * 5 AS INTEGER) AS VARCHAR) || '-' || CAST(least(CAST(floor(year / 5) * 5 AS INTEGER) + 4, 2025) AS VARCHAR) AS period_label,
    avg(acousticness) AS acousticness_mean,
    median(acousticness) AS acousticness_median,
    stddev_samp(acousticness) AS acousticness_std,
    avg(danceability) AS danceability_mean,
    median(danceability) AS danceability_median,
    stddev_samp(danceability) AS danceability_std,
    avg(energy) AS energy_mean,
    median(energy) AS energy_median,
    stddev_samp(energy) AS energy_std,
    avg(instrumentalness) AS instrumentalness_mean,
    median(instrumentalness) AS instrumentalness_median,
    stddev_samp(instrumentalness) AS instrumentalness_std,
    avg(liveness) AS liveness_mean,
    median(liveness) AS liveness_median,
    stddev_samp(liveness) AS liveness_std,
    avg(loudness) AS loudness_mean,
    median(loudness) AS loudness_median,
    stddev_samp(loudness) AS loudness_std,
    avg(speechiness) AS speechiness_mean,
    median(speechiness) AS speechiness_median,
    stddev_samp(speechiness) AS speechiness_std,
    avg(tempo) AS tempo_mean,
    median(tempo) AS tempo_median,
    stddev_samp(tempo) AS tempo_std,
    avg(valence) AS valence_mean,
    median(valence) AS valence_median,
    stddev_samp(valence) AS valence_std,
    count(*) AS track_count,
    CAST(floor(year / 5) * 5 AS INTEGER) AS year
FROM clean_tracks
GROUP BY 1, 2
