WITH {clean_plays}, {song_rank}, {enriched},
answers AS (
  SELECT lower(search_key) AS song, json_extract_string(body, '$.tracks.items[0].id') AS track_id
  FROM search_responses WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY lower(search_key) ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT station, CAST((epoch_s % 86400) // 3600 AS INTEGER) AS hour, count(*) AS plays, count(f.track_id) AS described,
       avg(tempo) AS tempo, avg(danceability) AS danceability, avg(energy) AS energy, avg(valence) AS valence
FROM clean c LEFT JOIN answers a ON lower(c.artist || '  ' || c.title) = a.song LEFT JOIN feats f ON a.track_id = f.track_id
GROUP BY ALL
