-- What the candidates of each search year lack, in their own records and in those that hydration gives them.
WITH c AS (
    SELECT search_year, id, popularity, album.release_date AS released FROM track_payloads WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_year, id ORDER BY seq DESC) = 1
), d AS (
    SELECT id, popularity, album.release_date AS released FROM track_details
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, seq DESC) = 1
), p AS (
    SELECT id, acousticness + danceability + energy + instrumentalness + liveness + loudness + speechiness + tempo + valence AS complete FROM audio_features
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), keyed AS (
    SELECT *, trim(split_part(substr(href, instr(href, '/track/') + 7), '?', 1)) AS id FROM fallback_features WHERE instr(href, '/track/') > 0
), f AS (
    SELECT id, acousticness + danceability + energy + instrumentalness + liveness + loudness + speechiness + tempo + valence AS complete FROM keyed WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), rows AS (
    SELECT c.*, bool_or(c.popularity IS NULL) OVER (PARTITION BY search_year) AND d.id IS NOT NULL AS replaced,
        d.popularity AS new_popularity, d.released AS new_released, p.complete AS by_p, f.complete AS by_f
    FROM c LEFT JOIN d ON c.id = d.id LEFT JOIN p ON c.id = p.id LEFT JOIN f ON c.id = f.id
)
SELECT search_year, count(*) AS candidates,
    count_if(popularity IS NULL) / count(*) AS no_popularity_before,
    count_if(CASE WHEN replaced THEN new_popularity ELSE popularity END IS NULL) / count(*) AS no_popularity_after,
    count_if(coalesce(released, '') = '') / count(*) AS no_release_date_before,
    count_if(coalesce(CASE WHEN replaced THEN new_released ELSE released END, '') = '') / count(*) AS no_release_date_after,
    count_if(by_p IS NULL) / count(*) AS no_features_primary, count_if(by_f IS NULL) / count(*) AS no_features_fallback
FROM rows GROUP BY search_year
