-- First and last period variance per feature with at least two periods, and whether spread shrank.
SELECT feature, first_variance, last_variance,
    CASE WHEN first_variance = 0 THEN 0.0 ELSE (last_variance - first_variance) / first_variance * 100 END AS change_pct,
    CASE WHEN last_variance < first_variance THEN 'decreasing' ELSE 'increasing' END AS direction
FROM (
    SELECT feature, arg_min(variance, period_start) AS first_variance, arg_max(variance, period_start) AS last_variance, count(*) AS periods
    FROM (
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'acousticness' AS feature, var_samp(acousticness) AS variance FROM clean_tracks GROUP BY 1 HAVING count(acousticness) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'danceability' AS feature, var_samp(danceability) AS variance FROM clean_tracks GROUP BY 1 HAVING count(danceability) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'energy' AS feature, var_samp(energy) AS variance FROM clean_tracks GROUP BY 1 HAVING count(energy) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'instrumentalness' AS feature, var_samp(instrumentalness) AS variance FROM clean_tracks GROUP BY 1 HAVING count(instrumentalness) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'liveness' AS feature, var_samp(liveness) AS variance FROM clean_tracks GROUP BY 1 HAVING count(liveness) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'loudness' AS feature, var_samp(loudness) AS variance FROM clean_tracks GROUP BY 1 HAVING count(loudness) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'speechiness' AS feature, var_samp(speechiness) AS variance FROM clean_tracks GROUP BY 1 HAVING count(speechiness) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'tempo' AS feature, var_samp(tempo) AS variance FROM clean_tracks GROUP BY 1 HAVING count(tempo) >= 2
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'valence' AS feature, var_samp(valence) AS variance FROM clean_tracks GROUP BY 1 HAVING count(valence) >= 2
    ) GROUP BY feature
) WHERE periods >= 2
