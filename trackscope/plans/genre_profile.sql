-- Tracks, share of the period and means per genre of the credited artists and five-year period.
WITH lines AS (
    SELECT DISTINCT line_no, id_artists FROM catalog_tracks
), credits AS (
    SELECT DISTINCT line_no, unnest(regexp_extract_all(id_artists, '[\[ ]''([^'']+)''', 1)) AS artist_id FROM lines
), artists AS (
    SELECT id, genres FROM artist_payloads
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, seq DESC) = 1
), genres AS (
    SELECT DISTINCT line_no, genre
    FROM (SELECT c.line_no, unnest(a.genres) AS genre FROM credits c JOIN artists a ON a.id = c.artist_id)
    WHERE genre <> ''
), tracks AS (
    SELECT *, year // 5 * 5 AS period_start FROM clean_tracks
), totals AS (
    SELECT period_start, count(*) AS n FROM tracks GROUP BY period_start
)
SELECT genre, period_start, count(*) AS tracks, count(*) / any_value(n) AS share, avg(popularity) AS popularity,
    avg(acousticness) AS acousticness, avg(danceability) AS danceability, avg(energy) AS energy, avg(instrumentalness) AS instrumentalness, avg(liveness) AS liveness, avg(loudness) AS loudness, avg(speechiness) AS speechiness, avg(tempo) AS tempo, avg(valence) AS valence
FROM tracks JOIN genres USING (line_no) JOIN totals USING (period_start)
GROUP BY genre, period_start
