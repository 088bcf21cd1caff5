-- track_page_requests: reference result in DuckDB SQL over views named like the landing tables.
SELECT DISTINCT id, "offset" FROM (
  SELECT al.id AS id, 50 AS "offset" FROM (SELECT unnest(from_json(body, '{"albums":[{"id":"VARCHAR","tracks":{"next":"VARCHAR"}}]}').albums) AS al
    FROM api_responses WHERE kind = 'albums' AND status = 200) WHERE al IS NOT NULL AND coalesce(al.tracks.next, '') <> ''
  UNION ALL
  SELECT request.id, request."offset" + 50 FROM api_responses
    WHERE kind = 'album_tracks' AND status = 200 AND coalesce(from_json(body, '{"next":"VARCHAR"}').next, '') <> '')
