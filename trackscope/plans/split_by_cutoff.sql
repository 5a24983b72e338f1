-- Each clean track's era: pre before 2010, post from 2010.
SELECT line_no, year, CASE WHEN year < 2010 THEN 'pre' ELSE 'post' END AS era
FROM clean_tracks
