-- Genre lists rendered as list literal text.
SELECT seq,
    '[' || array_to_string(list_transform(coalesce(genres, []), lambda g:
        CASE WHEN contains(coalesce(g, ''), '''') AND NOT contains(coalesce(g, ''), '"')
             THEN '"' || coalesce(g, '') || '"' ELSE '''' || coalesce(g, '') || '''' END), ', ') || ']' AS genres_text
FROM artist_payloads
