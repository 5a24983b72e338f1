-- Mean of each dashboard feature per release year, long.
SELECT year, 'danceability' AS feature, avg(danceability) AS mean FROM clean_tracks GROUP BY year
UNION ALL
SELECT year, 'energy' AS feature, avg(energy) AS mean FROM clean_tracks GROUP BY year
UNION ALL
SELECT year, 'valence' AS feature, avg(valence) AS mean FROM clean_tracks GROUP BY year
UNION ALL
SELECT year, 'acousticness' AS feature, avg(acousticness) AS mean FROM clean_tracks GROUP BY year
UNION ALL
SELECT year, 'tempo' AS feature, avg(tempo) AS mean FROM clean_tracks GROUP BY year
UNION ALL
SELECT year, 'loudness' AS feature, avg(loudness) AS mean FROM clean_tracks GROUP BY year
