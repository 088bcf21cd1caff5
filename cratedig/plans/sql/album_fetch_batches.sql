-- album_fetch_batches: reference result in DuckDB SQL over views named like the landing tables.
WITH album_rows_raw AS (SELECT seq, landed_at, NULLIF(id, '') AS t_id, NULLIF(name, '') AS t_name, NULLIF(artists, '') AS t_artists, NULLIF(type, '') AS t_type, NULLIF(release_date, '') AS t_release_date, NULLIF(total_tracks, '') AS t_total_tracks, NULLIF(markets, '') AS t_markets FROM album_rows WHERE id IS DISTINCT FROM 'id'),
album_rows_vals AS (SELECT *, t_id AS id, t_name AS name, CASE WHEN regexp_full_match(t_artists, '\[\s*(("([^"\\]|\\.)*"|''([^''\\]|\\.)*'')(\s*,\s*("([^"\\]|\\.)*"|''([^''\\]|\\.)*''))*)?\s*\]') AND json_valid(CASE WHEN strpos(t_artists, '"') = 0 THEN replace(t_artists, '''', '"') ELSE t_artists END) THEN from_json(CASE WHEN strpos(t_artists, '"') = 0 THEN replace(t_artists, '''', '"') ELSE t_artists END, '["VARCHAR"]') END AS artists, t_type AS type, t_release_date AS release_date, CASE WHEN regexp_full_match(t_total_tracks, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_total_tracks, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_total_tracks, '.', 1) END AS INTEGER) END AS total_tracks, CASE WHEN regexp_full_match(t_markets, '\[\s*(("([^"\\]|\\.)*"|''([^''\\]|\\.)*'')(\s*,\s*("([^"\\]|\\.)*"|''([^''\\]|\\.)*''))*)?\s*\]') AND json_valid(CASE WHEN strpos(t_markets, '"') = 0 THEN replace(t_markets, '''', '"') ELSE t_markets END) THEN from_json(CASE WHEN strpos(t_markets, '"') = 0 THEN replace(t_markets, '''', '"') ELSE t_markets END, '["VARCHAR"]') END AS markets FROM album_rows_raw),
album_rows_typed AS (SELECT *, ((t_id IS NOT NULL AND regexp_full_match(t_id, '[A-Za-z0-9_-]{22}')) AND true AND (t_artists IS NULL OR artists IS NOT NULL) AND true AND true AND (t_total_tracks IS NULL OR total_tracks IS NOT NULL) AND (t_markets IS NULL OR markets IS NOT NULL)) AS ok FROM album_rows_vals),
album_rows_loaded AS (SELECT seq, landed_at, id, name, artists, type, release_date, total_tracks, markets FROM album_rows_typed WHERE ok),
albums_first AS (SELECT seq, id, name, artists, type, release_date, total_tracks, markets FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM album_rows_loaded) WHERE rn = 1),
available AS (SELECT *, len(markets) AS n_markets FROM albums_first WHERE markets IS NOT NULL AND len(markets) > 0),
editions AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY replace(lower(name), 'ß', 'ss'), artists, total_tracks ORDER BY n_markets DESC, seq) AS rn FROM available) WHERE rn = 1),
filtered_albums AS (SELECT seq, id, name, artists, type, release_date, total_tracks, markets, CAST(n_markets AS INTEGER) AS n_markets, row_number() OVER (ORDER BY n_markets DESC, seq) AS rank FROM editions),
n AS (SELECT count(*) AS total FROM filtered_albums),
j AS (SELECT id, (SELECT total FROM n) - rank AS j FROM filtered_albums)
SELECT CAST(j // 20 AS BIGINT) AS batch_no, list(id ORDER BY j) AS ids FROM j GROUP BY 1
