-- The first line per (artists, name, year) of the typed rows; null keys compare equal.
SELECT *
FROM typed_tracks
QUALIFY row_number() OVER (PARTITION BY artists, name, year ORDER BY line_no) = 1
