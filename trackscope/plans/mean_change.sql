-- First and last period mean per feature and the change between them.
SELECT feature, first_mean, last_mean,
    CASE WHEN first_mean = 0 THEN 0.0 ELSE (last_mean - first_mean) / first_mean * 100 END AS change_pct
FROM (
    SELECT feature, arg_min(mean, period_start) AS first_mean, arg_max(mean, period_start) AS last_mean
    FROM (
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'acousticness' AS feature, avg(acousticness) AS mean FROM clean_tracks GROUP BY 1
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'danceability' AS feature, avg(danceability) AS mean FROM clean_tracks GROUP BY 1
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'energy' AS feature, avg(energy) AS mean FROM clean_tracks GROUP BY 1
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'instrumentalness' AS feature, avg(instrumentalness) AS mean FROM clean_tracks GROUP BY 1
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'liveness' AS feature, avg(liveness) AS mean FROM clean_tracks GROUP BY 1
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'loudness' AS feature, avg(loudness) AS mean FROM clean_tracks GROUP BY 1
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'speechiness' AS feature, avg(speechiness) AS mean FROM clean_tracks GROUP BY 1
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'tempo' AS feature, avg(tempo) AS mean FROM clean_tracks GROUP BY 1
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'valence' AS feature, avg(valence) AS mean FROM clean_tracks GROUP BY 1
    ) GROUP BY feature
)
