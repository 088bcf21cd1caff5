-- album_song_order: reference result in DuckDB SQL over views named like the landing tables.
WITH song_rows_raw AS (SELECT seq, landed_at, NULLIF(id, '') AS t_id, NULLIF(name, '') AS t_name, NULLIF(album, '') AS t_album, NULLIF(artists, '') AS t_artists, NULLIF(duration_ms, '') AS t_duration_ms, NULLIF(explicit, '') AS t_explicit, NULLIF(disc_number, '') AS t_disc_number, NULLIF(track_number, '') AS t_track_number FROM song_rows WHERE id IS DISTINCT FROM 'id'),
song_rows_vals AS (SELECT *, t_id AS id, t_name AS name, t_album AS album, CASE WHEN regexp_full_match(t_artists, '\[\s*(("([^"\\]|\\.)*"|''([^''\\]|\\.)*'')(\s*,\s*("([^"\\]|\\.)*"|''([^''\\]|\\.)*''))*)?\s*\]') AND json_valid(CASE WHEN strpos(t_artists, '"') = 0 THEN replace(t_artists, '''', '"') ELSE t_artists END) THEN from_json(CASE WHEN strpos(t_artists, '"') = 0 THEN replace(t_artists, '''', '"') ELSE t_artists END, '["VARCHAR"]') END AS artists, CASE WHEN regexp_full_match(t_duration_ms, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_duration_ms, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_duration_ms, '.', 1) END AS BIGINT) END AS duration_ms, CASE t_explicit WHEN '1' THEN true WHEN '0' THEN false END AS explicit, CASE WHEN regexp_full_match(t_disc_number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_disc_number, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_disc_number, '.', 1) END AS INTEGER) END AS disc_number, CASE WHEN regexp_full_match(t_track_number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_track_number, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_track_number, '.', 1) END AS INTEGER) END AS track_number FROM song_rows_raw),
song_rows_typed AS (SELECT *, ((t_id IS NOT NULL AND regexp_full_match(t_id, '[A-Za-z0-9_-]{22}')) AND true AND (t_album IS NULL OR regexp_full_match(t_album, '[A-Za-z0-9_-]{22}')) AND (t_artists IS NULL OR artists IS NOT NULL) AND (t_duration_ms IS NULL OR duration_ms IS NOT NULL) AND (t_explicit IS NULL OR explicit IS NOT NULL) AND (t_disc_number IS NULL OR disc_number IS NOT NULL) AND (t_track_number IS NULL OR track_number IS NOT NULL)) AS ok FROM song_rows_vals),
song_rows_loaded AS (SELECT seq, landed_at, id, name, album, artists, duration_ms, explicit, disc_number, track_number FROM song_rows_typed WHERE ok),
songs_first AS (SELECT seq, id, name, album, artists, duration_ms, explicit, disc_number, track_number FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM song_rows_loaded) WHERE rn = 1)
SELECT album, row_number() OVER (PARTITION BY album ORDER BY seq) AS position, id AS song FROM songs_first WHERE album IS NOT NULL
