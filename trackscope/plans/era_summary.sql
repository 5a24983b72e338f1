-- Mean, median and population std before 2010 and from 2010, with the change in mean.
SELECT 'acousticness' AS feature,
    avg(acousticness) FILTER (WHERE year < 2010) AS pre_mean, avg(acousticness) FILTER (WHERE year >= 2010) AS post_mean,
    median(acousticness) FILTER (WHERE year < 2010) AS pre_median, median(acousticness) FILTER (WHERE year >= 2010) AS post_median,
    stddev_pop(acousticness) FILTER (WHERE year < 2010) AS pre_std, stddev_pop(acousticness) FILTER (WHERE year >= 2010) AS post_std,
    (avg(acousticness) FILTER (WHERE year >= 2010) - avg(acousticness) FILTER (WHERE year < 2010)) / avg(acousticness) FILTER (WHERE year < 2010) * 100 AS mean_change_pct
FROM clean_tracks
UNION ALL
SELECT 'danceability' AS feature,
    avg(danceability) FILTER (WHERE year < 2010) AS pre_mean, avg(danceability) FILTER (WHERE year >= 2010) AS post_mean,
    median(danceability) FILTER (WHERE year < 2010) AS pre_median, median(danceability) FILTER (WHERE year >= 2010) AS post_median,
    stddev_pop(danceability) FILTER (WHERE year < 2010) AS pre_std, stddev_pop(danceability) FILTER (WHERE year >= 2010) AS post_std,
    (avg(danceability) FILTER (WHERE year >= 2010) - avg(danceability) FILTER (WHERE year < 2010)) / avg(danceability) FILTER (WHERE year < 2010) * 100 AS mean_change_pct
FROM clean_tracks
UNION ALL
SELECT 'energy' AS feature,
    avg(energy) FILTER (WHERE year < 2010) AS pre_mean, avg(energy) FILTER (WHERE year >= 2010) AS post_mean,
    median(energy) FILTER (WHERE year < 2010) AS pre_median, median(energy) FILTER (WHERE year >= 2010) AS post_median,
    stddev_pop(energy) FILTER (WHERE year < 2010) AS pre_std, stddev_pop(energy) FILTER (WHERE year >= 2010) AS post_std,
    (avg(energy) FILTER (WHERE year >= 2010) - avg(energy) FILTER (WHERE year < 2010)) / avg(energy) FILTER (WHERE year < 2010) * 100 AS mean_change_pct
FROM clean_tracks
UNION ALL
SELECT 'instrumentalness' AS feature,
    avg(instrumentalness) FILTER (WHERE year < 2010) AS pre_mean, avg(instrumentalness) FILTER (WHERE year >= 2010) AS post_mean,
    median(instrumentalness) FILTER (WHERE year < 2010) AS pre_median, median(instrumentalness) FILTER (WHERE year >= 2010) AS post_median,
    stddev_pop(instrumentalness) FILTER (WHERE year < 2010) AS pre_std, stddev_pop(instrumentalness) FILTER (WHERE year >= 2010) AS post_std,
    (avg(instrumentalness) FILTER (WHERE year >= 2010) - avg(instrumentalness) FILTER (WHERE year < 2010)) / avg(instrumentalness) FILTER (WHERE year < 2010) * 100 AS mean_change_pct
FROM clean_tracks
UNION ALL
SELECT 'liveness' AS feature,
    avg(liveness) FILTER (WHERE year < 2010) AS pre_mean, avg(liveness) FILTER (WHERE year >= 2010) AS post_mean,
    median(liveness) FILTER (WHERE year < 2010) AS pre_median, median(liveness) FILTER (WHERE year >= 2010) AS post_median,
    stddev_pop(liveness) FILTER (WHERE year < 2010) AS pre_std, stddev_pop(liveness) FILTER (WHERE year >= 2010) AS post_std,
    (avg(liveness) FILTER (WHERE year >= 2010) - avg(liveness) FILTER (WHERE year < 2010)) / avg(liveness) FILTER (WHERE year < 2010) * 100 AS mean_change_pct
FROM clean_tracks
UNION ALL
SELECT 'loudness' AS feature,
    avg(loudness) FILTER (WHERE year < 2010) AS pre_mean, avg(loudness) FILTER (WHERE year >= 2010) AS post_mean,
    median(loudness) FILTER (WHERE year < 2010) AS pre_median, median(loudness) FILTER (WHERE year >= 2010) AS post_median,
    stddev_pop(loudness) FILTER (WHERE year < 2010) AS pre_std, stddev_pop(loudness) FILTER (WHERE year >= 2010) AS post_std,
    (avg(loudness) FILTER (WHERE year >= 2010) - avg(loudness) FILTER (WHERE year < 2010)) / avg(loudness) FILTER (WHERE year < 2010) * 100 AS mean_change_pct
FROM clean_tracks
UNION ALL
SELECT 'speechiness' AS feature,
    avg(speechiness) FILTER (WHERE year < 2010) AS pre_mean, avg(speechiness) FILTER (WHERE year >= 2010) AS post_mean,
    median(speechiness) FILTER (WHERE year < 2010) AS pre_median, median(speechiness) FILTER (WHERE year >= 2010) AS post_median,
    stddev_pop(speechiness) FILTER (WHERE year < 2010) AS pre_std, stddev_pop(speechiness) FILTER (WHERE year >= 2010) AS post_std,
    (avg(speechiness) FILTER (WHERE year >= 2010) - avg(speechiness) FILTER (WHERE year < 2010)) / avg(speechiness) FILTER (WHERE year < 2010) * 100 AS mean_change_pct
FROM clean_tracks
UNION ALL
SELECT 'tempo' AS feature,
    avg(tempo) FILTER (WHERE year < 2010) AS pre_mean, avg(tempo) FILTER (WHERE year >= 2010) AS post_mean,
    median(tempo) FILTER (WHERE year < 2010) AS pre_median, median(tempo) FILTER (WHERE year >= 2010) AS post_median,
    stddev_pop(tempo) FILTER (WHERE year < 2010) AS pre_std, stddev_pop(tempo) FILTER (WHERE year >= 2010) AS post_std,
    (avg(tempo) FILTER (WHERE year >= 2010) - avg(tempo) FILTER (WHERE year < 2010)) / avg(tempo) FILTER (WHERE year < 2010) * 100 AS mean_change_pct
FROM clean_tracks
UNION ALL
SELECT 'valence' AS feature,
    avg(valence) FILTER (WHERE year < 2010) AS pre_mean, avg(valence) FILTER (WHERE year >= 2010) AS post_mean,
    median(valence) FILTER (WHERE year < 2010) AS pre_median, median(valence) FILTER (WHERE year >= 2010) AS post_median,
    stddev_pop(valence) FILTER (WHERE year < 2010) AS pre_std, stddev_pop(valence) FILTER (WHERE year >= 2010) AS post_std,
    (avg(valence) FILTER (WHERE year >= 2010) - avg(valence) FILTER (WHERE year < 2010)) / avg(valence) FILTER (WHERE year < 2010) * 100 AS mean_change_pct
FROM clean_tracks
