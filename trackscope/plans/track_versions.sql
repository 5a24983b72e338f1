-- Runs of equal values over each track's fetches, in the order they were made.
WITH fetches AS (
    SELECT id, fetched_at, 0 AS origin, seq, name, popularity, duration_ms, explicit, album.release_date AS release_date FROM track_payloads
    UNION ALL
    SELECT id, fetched_at, 1, seq, name, popularity, duration_ms, explicit, album.release_date FROM track_details
), marked AS (
    SELECT *, row(name, popularity, duration_ms, explicit, release_date) IS DISTINCT FROM
            lag(row(name, popularity, duration_ms, explicit, release_date)) OVER w
            OR row_number() OVER w = 1 AS begins
    FROM fetches WHERE id <> ''
    WINDOW w AS (PARTITION BY id ORDER BY fetched_at, origin, seq)
), numbered AS (
    SELECT *, CAST(sum(CAST(begins AS INTEGER)) OVER (PARTITION BY id ORDER BY fetched_at, origin, seq) AS INTEGER) AS version FROM marked
), versions AS (
    SELECT id, version, min(fetched_at) AS valid_from, count(*) AS fetches,
        any_value(row(name, popularity, duration_ms, explicit, release_date)) AS v
    FROM numbered GROUP BY id, version
)
SELECT id, version, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to,
    lead(valid_from) OVER (PARTITION BY id ORDER BY version) IS NULL AS is_current, fetches,
    v[1] AS name, v[2] AS popularity, v[3] AS duration_ms, v[4] AS explicit, v[5] AS release_date
FROM versions
