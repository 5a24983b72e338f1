-- Popularity per id backfilled from the latest detail record that has one.
WITH stored AS (
    SELECT id, popularity AS stored_popularity FROM track_payloads
    WHERE id IS NOT NULL AND id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), lookup AS (
    SELECT id, popularity AS lookup FROM track_details
    WHERE popularity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, seq DESC) = 1
)
SELECT s.id, s.stored_popularity, CAST(coalesce(l.lookup, s.stored_popularity, 0) AS BIGINT) AS popularity,
    (l.lookup IS NOT NULL AND (s.stored_popularity IS NULL OR l.lookup <> s.stored_popularity)) AS fixed,
    (l.lookup IS NOT NULL OR s.stored_popularity IS NOT NULL) AS resolved
FROM stored s LEFT JOIN lookup l ON s.id = l.id
