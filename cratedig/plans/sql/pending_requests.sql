-- pending_requests: reference result in DuckDB SQL over views named like the landing tables.
WITH cand AS (
  SELECT kind, request.id AS id, request."offset" AS "offset", request.ids AS ids FROM api_responses WHERE status <> 200
  UNION SELECT 'artist_albums', id, "offset", NULL::VARCHAR[] FROM (SELECT DISTINCT request.id AS id, request."offset" + 50 AS "offset" FROM api_responses
  WHERE kind = 'artist_albums' AND status = 200 AND coalesce(from_json(body, '{"next":"VARCHAR"}').next, '') <> '')
  UNION SELECT 'album_tracks', id, "offset", NULL::VARCHAR[] FROM (SELECT DISTINCT id, "offset" FROM (
  SELECT al.id AS id, 50 AS "offset" FROM (SELECT unnest(from_json(body, '{"albums":[{"id":"VARCHAR","tracks":{"next":"VARCHAR"}}]}').albums) AS al
    FROM api_responses WHERE kind = 'albums' AND status = 200) WHERE al IS NOT NULL AND coalesce(al.tracks.next, '') <> ''
  UNION ALL
  SELECT request.id, request."offset" + 50 FROM api_responses
    WHERE kind = 'album_tracks' AND status = 200 AND coalesce(from_json(body, '{"next":"VARCHAR"}').next, '') <> ''))),
done AS (SELECT kind, request.id AS id, request."offset" AS "offset", request.ids AS ids FROM api_responses WHERE status = 200)
SELECT * FROM cand c WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.kind IS NOT DISTINCT FROM c.kind AND d.id IS NOT DISTINCT FROM c.id
  AND d."offset" IS NOT DISTINCT FROM c."offset" AND d.ids IS NOT DISTINCT FROM c.ids)
