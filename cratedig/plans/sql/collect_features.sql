-- collect_features: reference result in DuckDB SQL over views named like the landing tables.
WITH b AS (SELECT seq, from_json(body, '{"audio_features":[{"id":"VARCHAR","danceability":"DOUBLE","energy":"DOUBLE","key":"INTEGER","loudness":"DOUBLE","mode":"INTEGER","speechiness":"DOUBLE","acousticness":"DOUBLE","instrumentalness":"DOUBLE","liveness":"DOUBLE","valence":"DOUBLE","tempo":"DOUBLE","time_signature":"INTEGER"}]}').audio_features AS fs
  FROM api_responses WHERE kind = 'audio_features' AND status = 200),
e AS (SELECT seq, CAST(generate_subscripts(fs, 1) - 1 AS INTEGER) AS pos, unnest(fs) AS f FROM b)
SELECT seq, pos, f.id AS id, f.danceability AS danceability, f.energy AS energy, f.key AS key, f.loudness AS loudness, f.mode AS mode, f.speechiness AS speechiness, f.acousticness AS acousticness, f.instrumentalness AS instrumentalness, f.liveness AS liveness, f.valence AS valence, f.tempo AS tempo, f.time_signature AS time_signature FROM e WHERE f IS NOT NULL
