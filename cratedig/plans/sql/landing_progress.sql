-- landing_progress: reference result in DuckDB SQL over views named like the landing tables.
WITH artist_rows_raw AS (SELECT seq, landed_at, NULLIF(id, '') AS t_id, NULLIF(name, '') AS t_name, NULLIF(followers, '') AS t_followers, NULLIF(genres, '') AS t_genres, NULLIF(related_artists, '') AS t_related_artists FROM artist_rows WHERE id IS DISTINCT FROM 'id'),
artist_rows_vals AS (SELECT *, t_id AS id, t_name AS name, CASE WHEN regexp_full_match(t_followers, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_followers, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_followers, '.', 1) END AS BIGINT) END AS followers, CASE WHEN regexp_full_match(t_genres, '\[\s*(("([^"\\]|\\.)*"|''([^''\\]|\\.)*'')(\s*,\s*("([^"\\]|\\.)*"|''([^''\\]|\\.)*''))*)?\s*\]') AND json_valid(CASE WHEN strpos(t_genres, '"') = 0 THEN replace(t_genres, '''', '"') ELSE t_genres END) THEN from_json(CASE WHEN strpos(t_genres, '"') = 0 THEN replace(t_genres, '''', '"') ELSE t_genres END, '["VARCHAR"]') END AS genres, CASE WHEN regexp_full_match(t_related_artists, '\[\s*(("([^"\\]|\\.)*"|''([^''\\]|\\.)*'')(\s*,\s*("([^"\\]|\\.)*"|''([^''\\]|\\.)*''))*)?\s*\]') AND json_valid(CASE WHEN strpos(t_related_artists, '"') = 0 THEN replace(t_related_artists, '''', '"') ELSE t_related_artists END) THEN from_json(CASE WHEN strpos(t_related_artists, '"') = 0 THEN replace(t_related_artists, '''', '"') ELSE t_related_artists END, '["VARCHAR"]') END AS related_artists FROM artist_rows_raw),
artist_rows_typed AS (SELECT *, ((t_id IS NOT NULL AND regexp_full_match(t_id, '[A-Za-z0-9_-]{22}')) AND true AND (t_followers IS NULL OR followers IS NOT NULL) AND (t_genres IS NULL OR genres IS NOT NULL) AND (t_related_artists IS NULL OR related_artists IS NOT NULL)) AS ok FROM artist_rows_vals),
artist_rows_loaded AS (SELECT seq, landed_at, id, name, followers, genres, related_artists FROM artist_rows_typed WHERE ok),
album_rows_raw AS (SELECT seq, landed_at, NULLIF(id, '') AS t_id, NULLIF(name, '') AS t_name, NULLIF(artists, '') AS t_artists, NULLIF(type, '') AS t_type, NULLIF(release_date, '') AS t_release_date, NULLIF(total_tracks, '') AS t_total_tracks, NULLIF(markets, '') AS t_markets FROM album_rows WHERE id IS DISTINCT FROM 'id'),
album_rows_vals AS (SELECT *, t_id AS id, t_name AS name, CASE WHEN regexp_full_match(t_artists, '\[\s*(("([^"\\]|\\.)*"|''([^''\\]|\\.)*'')(\s*,\s*("([^"\\]|\\.)*"|''([^''\\]|\\.)*''))*)?\s*\]') AND json_valid(CASE WHEN strpos(t_artists, '"') = 0 THEN replace(t_artists, '''', '"') ELSE t_artists END) THEN from_json(CASE WHEN strpos(t_artists, '"') = 0 THEN replace(t_artists, '''', '"') ELSE t_artists END, '["VARCHAR"]') END AS artists, t_type AS type, t_release_date AS release_date, CASE WHEN regexp_full_match(t_total_tracks, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_total_tracks, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_total_tracks, '.', 1) END AS INTEGER) END AS total_tracks, CASE WHEN regexp_full_match(t_markets, '\[\s*(("([^"\\]|\\.)*"|''([^''\\]|\\.)*'')(\s*,\s*("([^"\\]|\\.)*"|''([^''\\]|\\.)*''))*)?\s*\]') AND json_valid(CASE WHEN strpos(t_markets, '"') = 0 THEN replace(t_markets, '''', '"') ELSE t_markets END) THEN from_json(CASE WHEN strpos(t_markets, '"') = 0 THEN replace(t_markets, '''', '"') ELSE t_markets END, '["VARCHAR"]') END AS markets FROM album_rows_raw),
album_rows_typed AS (SELECT *, ((t_id IS NOT NULL AND regexp_full_match(t_id, '[A-Za-z0-9_-]{22}')) AND true AND (t_artists IS NULL OR artists IS NOT NULL) AND true AND true AND (t_total_tracks IS NULL OR total_tracks IS NOT NULL) AND (t_markets IS NULL OR markets IS NOT NULL)) AS ok FROM album_rows_vals),
album_rows_loaded AS (SELECT seq, landed_at, id, name, artists, type, release_date, total_tracks, markets FROM album_rows_typed WHERE ok),
song_rows_raw AS (SELECT seq, landed_at, NULLIF(id, '') AS t_id, NULLIF(name, '') AS t_name, NULLIF(album, '') AS t_album, NULLIF(artists, '') AS t_artists, NULLIF(duration_ms, '') AS t_duration_ms, NULLIF(explicit, '') AS t_explicit, NULLIF(disc_number, '') AS t_disc_number, NULLIF(track_number, '') AS t_track_number FROM song_rows WHERE id IS DISTINCT FROM 'id'),
song_rows_vals AS (SELECT *, t_id AS id, t_name AS name, t_album AS album, CASE WHEN regexp_full_match(t_artists, '\[\s*(("([^"\\]|\\.)*"|''([^''\\]|\\.)*'')(\s*,\s*("([^"\\]|\\.)*"|''([^''\\]|\\.)*''))*)?\s*\]') AND json_valid(CASE WHEN strpos(t_artists, '"') = 0 THEN replace(t_artists, '''', '"') ELSE t_artists END) THEN from_json(CASE WHEN strpos(t_artists, '"') = 0 THEN replace(t_artists, '''', '"') ELSE t_artists END, '["VARCHAR"]') END AS artists, CASE WHEN regexp_full_match(t_duration_ms, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_duration_ms, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_duration_ms, '.', 1) END AS BIGINT) END AS duration_ms, CASE t_explicit WHEN '1' THEN true WHEN '0' THEN false END AS explicit, CASE WHEN regexp_full_match(t_disc_number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_disc_number, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_disc_number, '.', 1) END AS INTEGER) END AS disc_number, CASE WHEN regexp_full_match(t_track_number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_track_number, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_track_number, '.', 1) END AS INTEGER) END AS track_number FROM song_rows_raw),
song_rows_typed AS (SELECT *, ((t_id IS NOT NULL AND regexp_full_match(t_id, '[A-Za-z0-9_-]{22}')) AND true AND (t_album IS NULL OR regexp_full_match(t_album, '[A-Za-z0-9_-]{22}')) AND (t_artists IS NULL OR artists IS NOT NULL) AND (t_duration_ms IS NULL OR duration_ms IS NOT NULL) AND (t_explicit IS NULL OR explicit IS NOT NULL) AND (t_disc_number IS NULL OR disc_number IS NOT NULL) AND (t_track_number IS NULL OR track_number IS NOT NULL)) AS ok FROM song_rows_vals),
song_rows_loaded AS (SELECT seq, landed_at, id, name, album, artists, duration_ms, explicit, disc_number, track_number FROM song_rows_typed WHERE ok),
feature_rows_raw AS (SELECT seq, landed_at, NULLIF(id, '') AS t_id, NULLIF(danceability, '') AS t_danceability, NULLIF(energy, '') AS t_energy, NULLIF(key, '') AS t_key, NULLIF(loudness, '') AS t_loudness, NULLIF(mode, '') AS t_mode, NULLIF(speechiness, '') AS t_speechiness, NULLIF(acousticness, '') AS t_acousticness, NULLIF(instrumentalness, '') AS t_instrumentalness, NULLIF(liveness, '') AS t_liveness, NULLIF(valence, '') AS t_valence, NULLIF(tempo, '') AS t_tempo, NULLIF(time_signature, '') AS t_time_signature FROM feature_rows WHERE id IS DISTINCT FROM 'id'),
feature_rows_vals AS (SELECT *, t_id AS id, CASE WHEN regexp_full_match(t_danceability, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_danceability AS DOUBLE)) THEN TRY_CAST(t_danceability AS DOUBLE) END AS danceability, CASE WHEN regexp_full_match(t_energy, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_energy AS DOUBLE)) THEN TRY_CAST(t_energy AS DOUBLE) END AS energy, CASE WHEN regexp_full_match(t_key, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_key, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_key, '.', 1) END AS INTEGER) END AS key, CASE WHEN regexp_full_match(t_loudness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_loudness AS DOUBLE)) THEN TRY_CAST(t_loudness AS DOUBLE) END AS loudness, CASE WHEN regexp_full_match(t_mode, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_mode, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_mode, '.', 1) END AS INTEGER) END AS mode, CASE WHEN regexp_full_match(t_speechiness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_speechiness AS DOUBLE)) THEN TRY_CAST(t_speechiness AS DOUBLE) END AS speechiness, CASE WHEN regexp_full_match(t_acousticness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_acousticness AS DOUBLE)) THEN TRY_CAST(t_acousticness AS DOUBLE) END AS acousticness, CASE WHEN regexp_full_match(t_instrumentalness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_instrumentalness AS DOUBLE)) THEN TRY_CAST(t_instrumentalness AS DOUBLE) END AS instrumentalness, CASE WHEN regexp_full_match(t_liveness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_liveness AS DOUBLE)) THEN TRY_CAST(t_liveness AS DOUBLE) END AS liveness, CASE WHEN regexp_full_match(t_valence, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_valence AS DOUBLE)) THEN TRY_CAST(t_valence AS DOUBLE) END AS valence, CASE WHEN regexp_full_match(t_tempo, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_tempo AS DOUBLE)) THEN TRY_CAST(t_tempo AS DOUBLE) END AS tempo, CASE WHEN regexp_full_match(t_time_signature, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_time_signature, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_time_signature, '.', 1) END AS INTEGER) END AS time_signature FROM feature_rows_raw),
feature_rows_typed AS (SELECT *, ((t_id IS NOT NULL AND regexp_full_match(t_id, '[A-Za-z0-9_-]{22}')) AND (t_danceability IS NULL OR danceability IS NOT NULL) AND (t_energy IS NULL OR energy IS NOT NULL) AND (t_key IS NULL OR key IS NOT NULL) AND (t_loudness IS NULL OR loudness IS NOT NULL) AND (t_mode IS NULL OR mode IS NOT NULL) AND (t_speechiness IS NULL OR speechiness IS NOT NULL) AND (t_acousticness IS NULL OR acousticness IS NOT NULL) AND (t_instrumentalness IS NULL OR instrumentalness IS NOT NULL) AND (t_liveness IS NULL OR liveness IS NOT NULL) AND (t_valence IS NULL OR valence IS NOT NULL) AND (t_tempo IS NULL OR tempo IS NOT NULL) AND (t_time_signature IS NULL OR time_signature IS NOT NULL)) AS ok FROM feature_rows_vals),
feature_rows_loaded AS (SELECT seq, landed_at, id, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, time_signature FROM feature_rows_typed WHERE ok)
SELECT 'artist_rows' AS "table", hour, coalesce(l.rows, 0) AS rows, coalesce(h.headers, 0) AS headers,
  coalesce(l.rejected, 0) AS rejected, coalesce(f.new_ids, 0) AS new_ids
FROM (SELECT date_trunc('hour', landed_at) AS hour, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS rejected FROM artist_rows_typed GROUP BY 1) l
FULL OUTER JOIN (SELECT date_trunc('hour', landed_at) AS hour, count(*) AS headers FROM artist_rows WHERE id = 'id' GROUP BY 1) h USING (hour)
FULL OUTER JOIN (SELECT date_trunc('hour', landed_at) AS hour, count(*) AS new_ids FROM
  (SELECT landed_at, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM artist_rows_typed WHERE ok) WHERE rn = 1 GROUP BY 1) f USING (hour)
UNION ALL
SELECT 'album_rows' AS "table", hour, coalesce(l.rows, 0) AS rows, coalesce(h.headers, 0) AS headers,
  coalesce(l.rejected, 0) AS rejected, coalesce(f.new_ids, 0) AS new_ids
FROM (SELECT date_trunc('hour', landed_at) AS hour, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS rejected FROM album_rows_typed GROUP BY 1) l
FULL OUTER JOIN (SELECT date_trunc('hour', landed_at) AS hour, count(*) AS headers FROM album_rows WHERE id = 'id' GROUP BY 1) h USING (hour)
FULL OUTER JOIN (SELECT date_trunc('hour', landed_at) AS hour, count(*) AS new_ids FROM
  (SELECT landed_at, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM album_rows_typed WHERE ok) WHERE rn = 1 GROUP BY 1) f USING (hour)
UNION ALL
SELECT 'song_rows' AS "table", hour, coalesce(l.rows, 0) AS rows, coalesce(h.headers, 0) AS headers,
  coalesce(l.rejected, 0) AS rejected, coalesce(f.new_ids, 0) AS new_ids
FROM (SELECT date_trunc('hour', landed_at) AS hour, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS rejected FROM song_rows_typed GROUP BY 1) l
FULL OUTER JOIN (SELECT date_trunc('hour', landed_at) AS hour, count(*) AS headers FROM song_rows WHERE id = 'id' GROUP BY 1) h USING (hour)
FULL OUTER JOIN (SELECT date_trunc('hour', landed_at) AS hour, count(*) AS new_ids FROM
  (SELECT landed_at, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM song_rows_typed WHERE ok) WHERE rn = 1 GROUP BY 1) f USING (hour)
UNION ALL
SELECT 'feature_rows' AS "table", hour, coalesce(l.rows, 0) AS rows, coalesce(h.headers, 0) AS headers,
  coalesce(l.rejected, 0) AS rejected, coalesce(f.new_ids, 0) AS new_ids
FROM (SELECT date_trunc('hour', landed_at) AS hour, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS rejected FROM feature_rows_typed GROUP BY 1) l
FULL OUTER JOIN (SELECT date_trunc('hour', landed_at) AS hour, count(*) AS headers FROM feature_rows WHERE id = 'id' GROUP BY 1) h USING (hour)
FULL OUTER JOIN (SELECT date_trunc('hour', landed_at) AS hour, count(*) AS new_ids FROM
  (SELECT landed_at, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM feature_rows_typed WHERE ok) WHERE rn = 1 GROUP BY 1) f USING (hour)
