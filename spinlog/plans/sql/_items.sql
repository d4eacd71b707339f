answered AS (
  SELECT search_key, from_json(json_extract(body, '$.tracks.items'),
           '[{"id":"VARCHAR","uri":"VARCHAR","name":"VARCHAR","artists":[{"name":"VARCHAR"}]}]') AS items
  FROM search_responses WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY search_key ORDER BY fetched_at DESC, response_id DESC) = 1)
