-- First record per (search year, id); null and empty ids dropped.
SELECT search_year, id, seq, name, popularity, duration_ms
FROM track_payloads
WHERE id IS NOT NULL AND id <> ''
QUALIFY row_number() OVER (PARTITION BY search_year, id ORDER BY seq) = 1
