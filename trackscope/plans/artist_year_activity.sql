-- Tracks per credited artist and year, and the share of that year's rows crediting the artist.
WITH credits AS (
    SELECT DISTINCT line_no, year, regexp_replace(a, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS artist
    FROM (SELECT line_no, year, unnest(string_split(artists, ', ')) AS a FROM clean_tracks)
), per_year AS (
    SELECT year, count(*) AS rows FROM clean_tracks GROUP BY year
)
SELECT c.artist, c.year, count(*) AS tracks, count(*) / any_value(p.rows) AS share
FROM credits c JOIN per_year p USING (year)
WHERE c.artist <> '' AND c.artist <> 'Unknown'
GROUP BY c.artist, c.year
