-- collect_artists: reference result in DuckDB SQL over views named like the landing tables.
SELECT seq, request.id AS id, request.name AS name, request.followers.total AS followers, request.genres AS genres,
  list_transform(from_json(body, '{"artists":[{"id":"VARCHAR"}]}').artists, lambda a: a.id) AS related_artists
FROM api_responses WHERE kind = 'related_artists' AND status = 200
