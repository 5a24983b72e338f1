-- Box-plot numbers per period and feature: quartiles, mean, 1.5-IQR whiskers and outlier count.
SELECT period_start, feature, n, q1, median, q3, mean,
    min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
    max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
    count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (
    SELECT l.period_start, l.feature, l.v, s.n, s.q1, s.median, s.q3, s.mean
    FROM (
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'acousticness' AS feature, acousticness AS v FROM clean_tracks WHERE acousticness IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'danceability' AS feature, danceability AS v FROM clean_tracks WHERE danceability IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'energy' AS feature, energy AS v FROM clean_tracks WHERE energy IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'instrumentalness' AS feature, instrumentalness AS v FROM clean_tracks WHERE instrumentalness IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'liveness' AS feature, liveness AS v FROM clean_tracks WHERE liveness IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'loudness' AS feature, loudness AS v FROM clean_tracks WHERE loudness IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'speechiness' AS feature, speechiness AS v FROM clean_tracks WHERE speechiness IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'tempo' AS feature, tempo AS v FROM clean_tracks WHERE tempo IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'valence' AS feature, valence AS v FROM clean_tracks WHERE valence IS NOT NULL
    ) l
    JOIN (
        SELECT period_start, feature, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
            quantile_cont(v, 0.75) AS q3, avg(v) AS mean
        FROM (
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'acousticness' AS feature, acousticness AS v FROM clean_tracks WHERE acousticness IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'danceability' AS feature, danceability AS v FROM clean_tracks WHERE danceability IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'energy' AS feature, energy AS v FROM clean_tracks WHERE energy IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'instrumentalness' AS feature, instrumentalness AS v FROM clean_tracks WHERE instrumentalness IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'liveness' AS feature, liveness AS v FROM clean_tracks WHERE liveness IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'loudness' AS feature, loudness AS v FROM clean_tracks WHERE loudness IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'speechiness' AS feature, speechiness AS v FROM clean_tracks WHERE speechiness IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'tempo' AS feature, tempo AS v FROM clean_tracks WHERE tempo IS NOT NULL
UNION ALL
SELECT CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, 'valence' AS feature, valence AS v FROM clean_tracks WHERE valence IS NOT NULL
        ) GROUP BY 1, 2
    ) s USING (period_start, feature)
)
GROUP BY period_start, feature, n, q1, median, q3, mean
