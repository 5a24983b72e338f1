-- The clean study table computed from catalog_tracks, as a plain SQL statement.
-- Used by the tests as an independent statement of what clean_tracks returns.
WITH typed AS (
    SELECT
        line_no,
        id,
        CASE WHEN artists IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A') THEN NULL ELSE artists END AS artists,
        CASE WHEN name IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A') THEN NULL ELSE name END AS name,
        regexp_replace(year, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS year_text,
        regexp_replace(duration_ms, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS duration_ms,
        regexp_replace(acousticness, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS acousticness,
        regexp_replace(danceability, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS danceability,
        regexp_replace(energy, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS energy,
        regexp_replace(instrumentalness, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS instrumentalness,
        regexp_replace(liveness, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS liveness,
        regexp_replace(loudness, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS loudness,
        regexp_replace(speechiness, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS speechiness,
        regexp_replace(tempo, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS tempo,
        regexp_replace(valence, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS valence,
        regexp_replace(popularity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS popularity
    FROM catalog_tracks
),
numbers AS (
    SELECT
        line_no, id, artists, name,
        CASE WHEN regexp_full_match(year_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(year_text AS DOUBLE) END AS year_num,
        CASE WHEN regexp_full_match(duration_ms, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(duration_ms AS DOUBLE) END AS duration_ms,
        CASE WHEN regexp_full_match(acousticness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(acousticness AS DOUBLE) END AS acousticness,
        CASE WHEN regexp_full_match(danceability, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(danceability AS DOUBLE) END AS danceability,
        CASE WHEN regexp_full_match(energy, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(energy AS DOUBLE) END AS energy,
        CASE WHEN regexp_full_match(instrumentalness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(instrumentalness AS DOUBLE) END AS instrumentalness,
        CASE WHEN regexp_full_match(liveness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(liveness AS DOUBLE) END AS liveness,
        CASE WHEN regexp_full_match(loudness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(loudness AS DOUBLE) END AS loudness,
        CASE WHEN regexp_full_match(speechiness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(speechiness AS DOUBLE) END AS speechiness,
        CASE WHEN regexp_full_match(tempo, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(tempo AS DOUBLE) END AS tempo,
        CASE WHEN regexp_full_match(valence, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(valence AS DOUBLE) END AS valence,
        CASE WHEN regexp_full_match(popularity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(popularity AS DOUBLE) END AS popularity
    FROM typed
),
in_range AS (
    SELECT * EXCLUDE (year_num), CAST(year_num AS INTEGER) AS year
    FROM numbers
    WHERE year_num = floor(year_num) AND year_num BETWEEN 1980 AND 2025
),
deduped AS (
    SELECT * FROM in_range
    QUALIFY row_number() OVER (PARTITION BY artists, name, year ORDER BY line_no) = 1
),
texts AS (
    SELECT
        * EXCLUDE (artists, name),
        regexp_replace(coalesce(name, 'Unknown'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS name,
        regexp_replace(coalesce(artists, 'Unknown'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s
    FROM deduped
),
artists_done AS (
    SELECT
        * EXCLUDE (s),
        CASE
            WHEN regexp_full_match(s, '(?s)\[\s*(?:(?:''(?:[^''\\\n]|\\.)*''|"(?:[^"\\\n]|\\.)*")\s*(?:,\s*(?:''(?:[^''\\\n]|\\.)*''|"(?:[^"\\\n]|\\.)*")\s*)*,?\s*)?\]')
                THEN array_to_string(
                    list_transform(
                        regexp_extract_all(s, '''(?:[^''\\\n]|\\.)*''|"(?:[^"\\\n]|\\.)*"'),
                        lambda q: regexp_replace(substring(q, 2, length(q) - 2), '\\([''"\\])', '\1', 'g')
                    ),
                    ', ')
            WHEN regexp_replace(s, '^[\[\]''"]+|[\[\]''"]+$', '', 'g') = '' THEN 'Unknown'
            ELSE regexp_replace(s, '^[\[\]''"]+|[\[\]''"]+$', '', 'g')
        END AS artists
    FROM texts
),
m1 AS (
    SELECT
        coalesce(median(acousticness) FILTER (WHERE year < 2021), median(acousticness), 0) AS acousticness,
        coalesce(median(danceability) FILTER (WHERE year < 2021), median(danceability), 0) AS danceability,
        coalesce(median(energy) FILTER (WHERE year < 2021), median(energy), 0) AS energy,
        coalesce(median(instrumentalness) FILTER (WHERE year < 2021), median(instrumentalness), 0) AS instrumentalness,
        coalesce(median(liveness) FILTER (WHERE year < 2021), median(liveness), 0) AS liveness,
        coalesce(median(loudness) FILTER (WHERE year < 2021), median(loudness), 0) AS loudness,
        coalesce(median(speechiness) FILTER (WHERE year < 2021), median(speechiness), 0) AS speechiness,
        coalesce(median(tempo) FILTER (WHERE year < 2021), median(tempo), 0) AS tempo,
        coalesce(median(valence) FILTER (WHERE year < 2021), median(valence), 0) AS valence,
        coalesce(median(duration_ms) FILTER (WHERE year < 2021), median(duration_ms), 0) AS duration_ms
    FROM artists_done
),
filled AS (
    SELECT
        t.line_no, t.id, t.artists, t.name, t.year, t.popularity,
        CASE WHEN t.year < 2021 THEN coalesce(t.duration_ms, m.duration_ms) ELSE t.duration_ms END AS duration_ms,
        CASE WHEN t.year < 2021 THEN coalesce(t.acousticness, m.acousticness) ELSE t.acousticness END AS acousticness,
        CASE WHEN t.year < 2021 THEN coalesce(t.danceability, m.danceability) ELSE t.danceability END AS danceability,
        CASE WHEN t.year < 2021 THEN coalesce(t.energy, m.energy) ELSE t.energy END AS energy,
        CASE WHEN t.year < 2021 THEN coalesce(t.instrumentalness, m.instrumentalness) ELSE t.instrumentalness END AS instrumentalness,
        CASE WHEN t.year < 2021 THEN coalesce(t.liveness, m.liveness) ELSE t.liveness END AS liveness,
        CASE WHEN t.year < 2021 THEN coalesce(t.loudness, m.loudness) ELSE t.loudness END AS loudness,
        CASE WHEN t.year < 2021 THEN coalesce(t.speechiness, m.speechiness) ELSE t.speechiness END AS speechiness,
        CASE WHEN t.year < 2021 THEN coalesce(t.tempo, m.tempo) ELSE t.tempo END AS tempo,
        CASE WHEN t.year < 2021 THEN coalesce(t.valence, m.valence) ELSE t.valence END AS valence
    FROM artists_done t CROSS JOIN m1 m
),
clipped AS (
    SELECT
        line_no, id, artists, name, year, popularity, duration_ms, tempo,
        least(greatest(acousticness, 0.0), 1.0) AS acousticness,
        least(greatest(danceability, 0.0), 1.0) AS danceability,
        least(greatest(energy, 0.0), 1.0) AS energy,
        least(greatest(instrumentalness, 0.0), 1.0) AS instrumentalness,
        least(greatest(liveness, 0.0), 1.0) AS liveness,
        least(greatest(loudness, -60.0), 0.0) AS loudness,
        least(greatest(speechiness, 0.0), 1.0) AS speechiness,
        least(greatest(valence, 0.0), 1.0) AS valence
    FROM filled
    WHERE duration_ms IS NOT NULL AND acousticness IS NOT NULL AND danceability IS NOT NULL
      AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL
      AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL
),
m2 AS (
    SELECT
        coalesce(median(tempo) FILTER (WHERE year < 2021), median(tempo), 0) AS tempo,
        coalesce(median(duration_ms) FILTER (WHERE year < 2021), median(duration_ms), 0) AS duration_ms,
        coalesce(median(popularity) FILTER (WHERE year < 2021), median(popularity)) AS popularity
    FROM clipped
),
replaced AS (
    SELECT
        c.* EXCLUDE (tempo, duration_ms, popularity),
        CASE WHEN c.year < 2021 AND (c.tempo < 30 OR c.tempo > 250) THEN m.tempo ELSE c.tempo END AS tempo,
        CASE WHEN c.year < 2021 AND (c.duration_ms < 10000 OR c.duration_ms > 3600000) THEN m.duration_ms ELSE c.duration_ms END AS duration_ms,
        CASE WHEN c.year < 2021 THEN coalesce(c.popularity, m.popularity) ELSE c.popularity END AS popularity
    FROM clipped c CROSS JOIN m2 m
)
SELECT
    artists, name, duration_ms, year, acousticness, danceability, energy, instrumentalness,
    liveness, loudness, speechiness, tempo, valence,
    CASE WHEN popularity < 0 THEN 0.0 WHEN popularity > 100 THEN 100.0 ELSE popularity END AS popularity,
    id, line_no
FROM replaced
