WITH {clean_plays}, {song_rank}, {enriched},
answers AS (
  SELECT search_key, json_extract_string(body, '$.tracks.items[0].id') AS track_id,
         json_extract_string(body, '$.tracks.items[0].artists[0].id') AS artist_id
  FROM search_responses WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY search_key ORDER BY fetched_at DESC, response_id DESC) = 1),
songs AS (SELECT artist || '  ' || title AS key, count(*) AS plays FROM clean GROUP BY ALL)
SELECT 'search' AS kind, key AS ref, CAST(sum(plays) AS BIGINT) AS plays FROM songs
WHERE key NOT IN (SELECT search_key FROM answers) GROUP BY ALL
UNION ALL
SELECT 'features', track_id, CAST(sum(plays) AS BIGINT) FROM songs JOIN answers ON key = search_key
WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM feats) GROUP BY ALL
UNION ALL
SELECT 'artist', artist_id, CAST(sum(plays) AS BIGINT) FROM songs JOIN answers ON key = search_key
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM arts) GROUP BY ALL
