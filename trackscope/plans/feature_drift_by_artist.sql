-- Change of each artist's feature means since their first period, less the change of the whole catalogue.
WITH long AS (
    UNPIVOT (SELECT line_no, year // 5 * 5 AS period_start, acousticness, danceability, energy, instrumentalness, liveness, loudness, speechiness, tempo, valence FROM clean_tracks)
    ON acousticness, danceability, energy, instrumentalness, liveness, loudness, speechiness, tempo, valence INTO NAME feature VALUE value
), credits AS (
    SELECT DISTINCT line_no, regexp_replace(a, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS artist
    FROM (SELECT line_no, unnest(string_split(artists, ', ')) AS a FROM clean_tracks)
), every AS (
    SELECT feature, period_start, avg(value) AS catalogue_mean FROM long GROUP BY ALL
), own AS (
    SELECT artist, feature, period_start, count(*) AS period_tracks, avg(value) AS artist_mean
    FROM long JOIN credits USING (line_no) WHERE artist NOT IN ('', 'Unknown') GROUP BY ALL
), changes AS (
    SELECT *, sum(period_tracks) OVER (PARTITION BY artist, feature) AS artist_tracks, count(*) OVER (PARTITION BY artist, feature) AS periods,
        artist_mean - first_value(artist_mean) OVER (PARTITION BY artist, feature ORDER BY period_start) AS artist_change,
        catalogue_mean - first_value(catalogue_mean) OVER (PARTITION BY artist, feature ORDER BY period_start) AS catalogue_change
    FROM own JOIN every USING (feature, period_start)
)
SELECT artist, feature, period_start, artist_tracks, period_tracks, artist_mean, catalogue_mean, artist_change, catalogue_change,
    artist_change - catalogue_change AS drift
FROM changes WHERE periods > 1
