-- Export lines whose numeric year lies in 1980-2025; null years dropped.
SELECT line_no, year
FROM coerced
WHERE year BETWEEN 1980 AND 2025
