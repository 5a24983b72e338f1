-- Missing artists and names become Unknown; surrounding white space is trimmed.
SELECT line_no,
    regexp_replace(coalesce(artists, 'Unknown'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS artists,
    regexp_replace(coalesce(name, 'Unknown'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS name
FROM typed_tracks
