-- The 50 most popular deduplicated candidates per search year; null popularity ranks as 0, ties by arrival.
WITH cands AS (
    SELECT search_year, id, min(seq) OVER (PARTITION BY search_year, id) AS first_seq, popularity
    FROM track_payloads WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_year, id ORDER BY seq DESC) = 1
)
SELECT search_year, id, rank, popularity FROM (
    SELECT search_year, id, popularity,
        CAST(row_number() OVER (PARTITION BY search_year ORDER BY coalesce(popularity, 0) DESC, first_seq) AS INTEGER) AS rank
    FROM cands
) WHERE rank <= 50
