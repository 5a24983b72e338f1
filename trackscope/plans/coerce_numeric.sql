-- Numeric text columns of the export as doubles; junk and missing tokens null.
SELECT line_no, id,
    CASE WHEN regexp_full_match(regexp_replace(year, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(year, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS year,
    CASE WHEN regexp_full_match(regexp_replace(duration_ms, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(duration_ms, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS duration_ms,
    CASE WHEN regexp_full_match(regexp_replace(explicit, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(explicit, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS explicit,
    CASE WHEN regexp_full_match(regexp_replace(key, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(key, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS key,
    CASE WHEN regexp_full_match(regexp_replace(mode, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(mode, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS mode,
    CASE WHEN regexp_full_match(regexp_replace(acousticness, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(acousticness, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS acousticness,
    CASE WHEN regexp_full_match(regexp_replace(danceability, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(danceability, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS danceability,
    CASE WHEN regexp_full_match(regexp_replace(energy, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(energy, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS energy,
    CASE WHEN regexp_full_match(regexp_replace(instrumentalness, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(instrumentalness, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS instrumentalness,
    CASE WHEN regexp_full_match(regexp_replace(liveness, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(liveness, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS liveness,
    CASE WHEN regexp_full_match(regexp_replace(loudness, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(loudness, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS loudness,
    CASE WHEN regexp_full_match(regexp_replace(speechiness, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(speechiness, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS speechiness,
    CASE WHEN regexp_full_match(regexp_replace(tempo, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(tempo, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS tempo,
    CASE WHEN regexp_full_match(regexp_replace(valence, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(valence, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS valence,
    CASE WHEN regexp_full_match(regexp_replace(popularity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(popularity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS popularity
FROM catalog_tracks
