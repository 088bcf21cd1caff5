-- album_requests: reference result in DuckDB SQL over views named like the landing tables.
WITH artist_rows_raw AS (SELECT seq, landed_at, NULLIF(id, '') AS t_id, NULLIF(name, '') AS t_name, NULLIF(followers, '') AS t_followers, NULLIF(genres, '') AS t_genres, NULLIF(related_artists, '') AS t_related_artists FROM artist_rows WHERE id IS DISTINCT FROM 'id'),
artist_rows_vals AS (SELECT *, t_id AS id, t_name AS name, CASE WHEN regexp_full_match(t_followers, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_followers, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_followers, '.', 1) END AS BIGINT) END AS followers, CASE WHEN regexp_full_match(t_genres, '\[\s*(("([^"\\]|\\.)*"|''([^''\\]|\\.)*'')(\s*,\s*("([^"\\]|\\.)*"|''([^''\\]|\\.)*''))*)?\s*\]') AND json_valid(CASE WHEN strpos(t_genres, '"') = 0 THEN replace(t_genres, '''', '"') ELSE t_genres END) THEN from_json(CASE WHEN strpos(t_genres, '"') = 0 THEN replace(t_genres, '''', '"') ELSE t_genres END, '["VARCHAR"]') END AS genres, CASE WHEN regexp_full_match(t_related_artists, '\[\s*(("([^"\\]|\\.)*"|''([^''\\]|\\.)*'')(\s*,\s*("([^"\\]|\\.)*"|''([^''\\]|\\.)*''))*)?\s*\]') AND json_valid(CASE WHEN strpos(t_related_artists, '"') = 0 THEN replace(t_related_artists, '''', '"') ELSE t_related_artists END) THEN from_json(CASE WHEN strpos(t_related_artists, '"') = 0 THEN replace(t_related_artists, '''', '"') ELSE t_related_artists END, '["VARCHAR"]') END AS related_artists FROM artist_rows_raw),
artist_rows_typed AS (SELECT *, ((t_id IS NOT NULL AND regexp_full_match(t_id, '[A-Za-z0-9_-]{22}')) AND true AND (t_followers IS NULL OR followers IS NOT NULL) AND (t_genres IS NULL OR genres IS NOT NULL) AND (t_related_artists IS NULL OR related_artists IS NOT NULL)) AS ok FROM artist_rows_vals),
artist_rows_loaded AS (SELECT seq, landed_at, id, name, followers, genres, related_artists FROM artist_rows_typed WHERE ok),
artists_first AS (SELECT seq, id, name, followers, genres, related_artists FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM artist_rows_loaded) WHERE rn = 1),
kept AS (SELECT * FROM artists_first WHERE followers >= 1000)
SELECT id, 0 AS "offset", 'album,single' AS album_types FROM kept
