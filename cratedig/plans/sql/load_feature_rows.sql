-- load_feature_rows: reference result in DuckDB SQL over views named like the landing tables.
WITH feature_rows_raw AS (SELECT seq, landed_at, NULLIF(id, '') AS t_id, NULLIF(danceability, '') AS t_danceability, NULLIF(energy, '') AS t_energy, NULLIF(key, '') AS t_key, NULLIF(loudness, '') AS t_loudness, NULLIF(mode, '') AS t_mode, NULLIF(speechiness, '') AS t_speechiness, NULLIF(acousticness, '') AS t_acousticness, NULLIF(instrumentalness, '') AS t_instrumentalness, NULLIF(liveness, '') AS t_liveness, NULLIF(valence, '') AS t_valence, NULLIF(tempo, '') AS t_tempo, NULLIF(time_signature, '') AS t_time_signature FROM feature_rows WHERE id IS DISTINCT FROM 'id'),
feature_rows_vals AS (SELECT *, t_id AS id, CASE WHEN regexp_full_match(t_danceability, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_danceability AS DOUBLE)) THEN TRY_CAST(t_danceability AS DOUBLE) END AS danceability, CASE WHEN regexp_full_match(t_energy, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_energy AS DOUBLE)) THEN TRY_CAST(t_energy AS DOUBLE) END AS energy, CASE WHEN regexp_full_match(t_key, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_key, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_key, '.', 1) END AS INTEGER) END AS key, CASE WHEN regexp_full_match(t_loudness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_loudness AS DOUBLE)) THEN TRY_CAST(t_loudness AS DOUBLE) END AS loudness, CASE WHEN regexp_full_match(t_mode, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_mode, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_mode, '.', 1) END AS INTEGER) END AS mode, CASE WHEN regexp_full_match(t_speechiness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_speechiness AS DOUBLE)) THEN TRY_CAST(t_speechiness AS DOUBLE) END AS speechiness, CASE WHEN regexp_full_match(t_acousticness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_acousticness AS DOUBLE)) THEN TRY_CAST(t_acousticness AS DOUBLE) END AS acousticness, CASE WHEN regexp_full_match(t_instrumentalness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_instrumentalness AS DOUBLE)) THEN TRY_CAST(t_instrumentalness AS DOUBLE) END AS instrumentalness, CASE WHEN regexp_full_match(t_liveness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_liveness AS DOUBLE)) THEN TRY_CAST(t_liveness AS DOUBLE) END AS liveness, CASE WHEN regexp_full_match(t_valence, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_valence AS DOUBLE)) THEN TRY_CAST(t_valence AS DOUBLE) END AS valence, CASE WHEN regexp_full_match(t_tempo, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_tempo AS DOUBLE)) THEN TRY_CAST(t_tempo AS DOUBLE) END AS tempo, CASE WHEN regexp_full_match(t_time_signature, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN split_part(t_time_signature, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part(t_time_signature, '.', 1) END AS INTEGER) END AS time_signature FROM feature_rows_raw),
feature_rows_typed AS (SELECT *, ((t_id IS NOT NULL AND regexp_full_match(t_id, '[A-Za-z0-9_-]{22}')) AND (t_danceability IS NULL OR danceability IS NOT NULL) AND (t_energy IS NULL OR energy IS NOT NULL) AND (t_key IS NULL OR key IS NOT NULL) AND (t_loudness IS NULL OR loudness IS NOT NULL) AND (t_mode IS NULL OR mode IS NOT NULL) AND (t_speechiness IS NULL OR speechiness IS NOT NULL) AND (t_acousticness IS NULL OR acousticness IS NOT NULL) AND (t_instrumentalness IS NULL OR instrumentalness IS NOT NULL) AND (t_liveness IS NULL OR liveness IS NOT NULL) AND (t_valence IS NULL OR valence IS NOT NULL) AND (t_tempo IS NULL OR tempo IS NOT NULL) AND (t_time_signature IS NULL OR time_signature IS NOT NULL)) AS ok FROM feature_rows_vals),
feature_rows_loaded AS (SELECT seq, landed_at, id, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, time_signature FROM feature_rows_typed WHERE ok)
SELECT * FROM feature_rows_loaded
