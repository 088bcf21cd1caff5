-- unseen_related_artists: reference result in DuckDB SQL over views named like the landing tables.
WITH ok AS (SELECT * FROM api_responses WHERE kind = 'related_artists' AND status = 200)
SELECT DISTINCT id FROM (SELECT unnest(list_transform(from_json(body, '{"artists":[{"id":"VARCHAR"}]}').artists, lambda a: a.id)) AS id FROM ok)
WHERE id IS NOT NULL AND id NOT IN (SELECT request.id FROM ok WHERE request.id IS NOT NULL)
