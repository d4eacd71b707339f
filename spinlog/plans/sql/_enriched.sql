chart AS (SELECT station, rank, artist, title, artist || '  ' || title AS search_key
          FROM ranked WHERE rank <= 200),
resp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT search_key, fetched_at, response_id, body,
           row_number() OVER (PARTITION BY search_key ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM search_responses
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
      AND search_key IN (SELECT search_key FROM chart)) WHERE rn = 1),
matches AS (
  SELECT c.station, c.rank, c.artist, c.title,
         json_extract_string(r.body, '$.tracks.items[0].id') AS track_id,
         json_extract_string(r.body, '$.tracks.items[0].uri') AS track_uri,
         json_extract_string(r.body, '$.tracks.items[0].name') AS track_name,
         json_extract_string(r.body, '$.tracks.items[0].artists[0].id') AS artist_id,
         CAST(json_array_length(r.body, '$.tracks.items') AS INTEGER) AS hits,
         r.response_id
  FROM chart c LEFT JOIN resp r ON c.search_key = r.search_key),
feats AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT track_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           TRY_CAST(json_extract_string(body, '$.danceability') AS DOUBLE) AS danceability,
           TRY_CAST(json_extract_string(body, '$.energy') AS DOUBLE) AS energy,
           TRY_CAST(json_extract_string(body, '$.acousticness') AS DOUBLE) AS acousticness,
           TRY_CAST(json_extract_string(body, '$.liveness') AS DOUBLE) AS liveness,
           TRY_CAST(json_extract_string(body, '$.valence') AS DOUBLE) AS valence,
           TRY_CAST(json_extract_string(body, '$.loudness') AS DOUBLE) AS loudness,
           TRY_CAST(json_extract_string(body, '$.instrumentalness') AS DOUBLE) AS instrumentalness,
           TRY_CAST(json_extract_string(body, '$.tempo') AS DOUBLE) AS tempo,
           TRY_CAST(json_extract_string(body, '$.duration_ms') AS BIGINT) AS duration_ms,
           TRY_CAST(json_extract_string(body, '$.key') AS BIGINT) AS key,
           TRY_CAST(json_extract_string(body, '$.mode') AS BIGINT) AS mode,
           row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) AS rn
    FROM feature_responses
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.id') IS NOT NULL)
  WHERE rn = 1),
arts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT artist_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           json_extract_string(body, '$.name') AS name,
           TRY_CAST(json_extract_string(body, '$.popularity') AS BIGINT) AS popularity,
           CASE WHEN json_type(body, '$.genres') = 'ARRAY'
                THEN CAST(json_extract(body, '$.genres') AS VARCHAR[]) END AS genres,
           TRY_CAST(json_extract_string(body, '$.followers.total') AS BIGINT) AS followers,
           row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC) AS rn
    FROM artist_responses
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.id') IS NOT NULL)
  WHERE rn = 1),
enriched AS (
  SELECT m.station, m.rank AS chart_rank, m.artist, m.title, m.track_id, m.track_name, m.artist_id,
         a.name AS artist_name, a.popularity, a.genres, f.energy, f.danceability, f.acousticness,
         f.liveness, f.valence, f.loudness, f.instrumentalness, f.tempo, f.duration_ms
  FROM matches m JOIN feats f ON m.track_id = f.track_id JOIN arts a ON m.artist_id = a.artist_id),
station_tracks AS (SELECT station, count(*) AS station_tracks FROM enriched GROUP BY station),
genre_rows AS (SELECT station, chart_rank, track_id, track_name, artist_name, unnest(genres) AS genre
               FROM enriched)
