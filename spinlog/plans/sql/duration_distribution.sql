WITH {clean_plays}, {song_rank}, {enriched}
, c AS (
  SELECT station, duration_ms // 60000 AS minute,
         ((2 * (duration_ms % 60000) + 10000) // 20000) * 10 AS seconds, count(*) AS tracks
  FROM enriched WHERE (2 * duration_ms + 60000) // 120000 < 9 GROUP BY ALL)
SELECT c.station, CAST(minute AS BIGINT) AS minute, CAST(seconds AS BIGINT) AS seconds, tracks, station_tracks,
       ((20000 * tracks + station_tracks) // (2 * station_tracks)) / 100 AS pct
FROM c JOIN station_tracks USING (station)
