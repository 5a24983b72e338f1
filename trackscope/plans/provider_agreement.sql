-- Differences between the two providers' latest records of the same track, per feature.
WITH p AS (
    SELECT * FROM audio_features WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), keyed AS (
    SELECT *, trim(split_part(split_part(substr(href, instr(href, '/track/') + 7), '?', 1), '?', 1)) AS id FROM fallback_features WHERE instr(href, '/track/') > 0
), f AS (
    SELECT * FROM keyed WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), long AS (
    SELECT unnest(['acousticness', 'danceability', 'energy', 'instrumentalness', 'liveness', 'loudness', 'speechiness', 'tempo', 'valence']) AS feature,
        unnest([p.acousticness, p.danceability, p.energy, p.instrumentalness, p.liveness, p.loudness, p.speechiness, p.tempo, p.valence]) AS a,
        unnest([f.acousticness, f.danceability, f.energy, f.instrumentalness, f.liveness, f.loudness, f.speechiness, f.tempo, f.valence]) AS b
    FROM p JOIN f ON p.id = f.id
)
SELECT feature, count(*) AS ids, count(a + b) AS compared, avg(b - a) AS mean_difference, avg(abs(b - a)) AS mean_abs_difference,
    avg(b - a) / nullif(stddev_pop(a) FILTER (WHERE b IS NOT NULL), 0) AS shift, corr(a, b) AS pearson
FROM long GROUP BY feature
