-- Five-year period of each clean track.
SELECT line_no, year, CAST(floor(year / 5) * 5 AS INTEGER) AS period_start, CAST(CAST(floor(year / 5) * 5 AS INTEGER) AS VARCHAR) || '-' || CAST(least(CAST(floor(year / 5) * 5 AS INTEGER) + 4, 2025) AS VARCHAR) AS period_label FROM clean_tracks
