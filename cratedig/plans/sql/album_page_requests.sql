-- album_page_requests: reference result in DuckDB SQL over views named like the landing tables.
SELECT DISTINCT request.id AS id, request."offset" + 50 AS "offset" FROM api_responses
  WHERE kind = 'artist_albums' AND status = 200 AND coalesce(from_json(body, '{"next":"VARCHAR"}').next, '') <> ''
