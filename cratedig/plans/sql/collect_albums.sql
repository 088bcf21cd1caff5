-- collect_albums: reference result in DuckDB SQL over views named like the landing tables.
WITH p AS (SELECT seq, from_json(body, '{"items":[{"id":"VARCHAR","name":"VARCHAR","artists":[{"id":"VARCHAR"}],"album_type":"VARCHAR","release_date":"VARCHAR","total_tracks":"INTEGER","available_markets":["VARCHAR"]}]}').items AS items
  FROM api_responses WHERE kind = 'artist_albums' AND status = 200),
e AS (SELECT seq, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, unnest(items) AS it FROM p)
SELECT seq, pos, it.id AS id, it.name AS name, list_transform(it.artists, lambda a: a.id) AS artists, it.album_type AS type,
  it.release_date AS release_date, it.total_tracks AS total_tracks, it.available_markets AS markets FROM e WHERE it IS NOT NULL
