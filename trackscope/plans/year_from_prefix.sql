-- Year from the first four characters of the release date, 0 on failure.
SELECT line_no, release_date,
    CASE WHEN regexp_full_match(substr(release_date, 1, 4), '[0-9]{4}') THEN CAST(substr(release_date, 1, 4) AS INTEGER) ELSE 0 END AS year
FROM catalog_tracks
