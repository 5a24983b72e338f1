-- Rows and nulls per column of the clean table; mean, median and sample std of the features and duration.
SELECT 'artists' AS "column", count(*) AS rows, count(*) - count(artists) AS nulls, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS std FROM clean_tracks
UNION ALL
SELECT 'name' AS "column", count(*) AS rows, count(*) - count(name) AS nulls, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS std FROM clean_tracks
UNION ALL
SELECT 'duration_ms' AS "column", count(*) AS rows, count(*) - count(duration_ms) AS nulls, avg(duration_ms) AS mean, median(duration_ms) AS median, stddev_samp(duration_ms) AS std FROM clean_tracks
UNION ALL
SELECT 'year' AS "column", count(*) AS rows, count(*) - count(year) AS nulls, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS std FROM clean_tracks
UNION ALL
SELECT 'acousticness' AS "column", count(*) AS rows, count(*) - count(acousticness) AS nulls, avg(acousticness) AS mean, median(acousticness) AS median, stddev_samp(acousticness) AS std FROM clean_tracks
UNION ALL
SELECT 'danceability' AS "column", count(*) AS rows, count(*) - count(danceability) AS nulls, avg(danceability) AS mean, median(danceability) AS median, stddev_samp(danceability) AS std FROM clean_tracks
UNION ALL
SELECT 'energy' AS "column", count(*) AS rows, count(*) - count(energy) AS nulls, avg(energy) AS mean, median(energy) AS median, stddev_samp(energy) AS std FROM clean_tracks
UNION ALL
SELECT 'instrumentalness' AS "column", count(*) AS rows, count(*) - count(instrumentalness) AS nulls, avg(instrumentalness) AS mean, median(instrumentalness) AS median, stddev_samp(instrumentalness) AS std FROM clean_tracks
UNION ALL
SELECT 'liveness' AS "column", count(*) AS rows, count(*) - count(liveness) AS nulls, avg(liveness) AS mean, median(liveness) AS median, stddev_samp(liveness) AS std FROM clean_tracks
UNION ALL
SELECT 'loudness' AS "column", count(*) AS rows, count(*) - count(loudness) AS nulls, avg(loudness) AS mean, median(loudness) AS median, stddev_samp(loudness) AS std FROM clean_tracks
UNION ALL
SELECT 'speechiness' AS "column", count(*) AS rows, count(*) - count(speechiness) AS nulls, avg(speechiness) AS mean, median(speechiness) AS median, stddev_samp(speechiness) AS std FROM clean_tracks
UNION ALL
SELECT 'tempo' AS "column", count(*) AS rows, count(*) - count(tempo) AS nulls, avg(tempo) AS mean, median(tempo) AS median, stddev_samp(tempo) AS std FROM clean_tracks
UNION ALL
SELECT 'valence' AS "column", count(*) AS rows, count(*) - count(valence) AS nulls, avg(valence) AS mean, median(valence) AS median, stddev_samp(valence) AS std FROM clean_tracks
UNION ALL
SELECT 'popularity' AS "column", count(*) AS rows, count(*) - count(popularity) AS nulls, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS std FROM clean_tracks
UNION ALL
SELECT 'id' AS "column", count(*) AS rows, count(*) - count(id) AS nulls, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS std FROM clean_tracks
UNION ALL
SELECT 'line_no' AS "column", count(*) AS rows, count(*) - count(line_no) AS nulls, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS std FROM clean_tracks
