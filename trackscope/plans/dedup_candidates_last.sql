-- Last record's values per (search year, id) at the first-seen position.
SELECT search_year, id, min(seq) OVER (PARTITION BY search_year, id) AS first_seq, seq, name, popularity, duration_ms
FROM track_payloads
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY search_year, id ORDER BY seq DESC) = 1
