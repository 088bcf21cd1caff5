-- collect_songs: reference result in DuckDB SQL over views named like the landing tables.
WITH b AS (SELECT seq, from_json(body, '{"albums":[{"id":"VARCHAR","tracks":{"items":[{"id":"VARCHAR","name":"VARCHAR","artists":[{"id":"VARCHAR"}],"duration_ms":"BIGINT","explicit":"BOOLEAN","disc_number":"INTEGER","track_number":"INTEGER"}]}}]}').albums AS albums
  FROM api_responses WHERE kind = 'albums' AND status = 200),
ba AS (SELECT seq, CAST(generate_subscripts(albums, 1) - 1 AS INTEGER) AS album_pos, unnest(albums) AS al FROM b),
bt AS (SELECT seq, album_pos, al.id AS album, CAST(generate_subscripts(al.tracks.items, 1) - 1 AS INTEGER) AS pos, unnest(al.tracks.items) AS t FROM ba WHERE al IS NOT NULL),
p AS (SELECT seq, request.id AS album, from_json(body, '{"items":[{"id":"VARCHAR","name":"VARCHAR","artists":[{"id":"VARCHAR"}],"duration_ms":"BIGINT","explicit":"BOOLEAN","disc_number":"INTEGER","track_number":"INTEGER"}]}').items AS items FROM api_responses WHERE kind = 'album_tracks' AND status = 200),
pt AS (SELECT seq, 0 AS album_pos, album, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, unnest(items) AS t FROM p),
t AS (SELECT * FROM bt UNION ALL SELECT * FROM pt)
SELECT seq, album_pos, pos, t.id AS id, t.name AS name, album, list_transform(t.artists, lambda a: a.id) AS artists, t.duration_ms AS duration_ms,
  t.explicit AS explicit, t.disc_number AS disc_number, t.track_number AS track_number FROM t WHERE t IS NOT NULL
