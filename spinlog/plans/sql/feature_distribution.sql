WITH {clean_plays}, {song_rank}, {enriched}
, long AS (
  SELECT station, 'popularity' AS feature, round(popularity / 10) * 10 AS bucket, 2 AS digits FROM enriched
  UNION ALL SELECT station, 'tempo', round(tempo / 10) * 10, 2 FROM enriched
  UNION ALL SELECT station, 'danceability', round(danceability * 10) / 10, 1 FROM enriched
  UNION ALL SELECT station, 'valence', round(valence * 10) / 10, 1 FROM enriched
  UNION ALL SELECT station, 'energy', round(energy * 10) / 10, 1 FROM enriched),
c AS (SELECT station, feature, CAST(bucket AS DOUBLE) AS bucket, digits, count(*) AS tracks FROM long GROUP BY ALL)
SELECT c.station, feature, bucket, tracks, station_tracks,
       CASE WHEN digits = 2 THEN ((20000 * tracks + station_tracks) // (2 * station_tracks)) / 100
            ELSE ((2000 * tracks + station_tracks) // (2 * station_tracks)) / 10 END AS pct
FROM c JOIN station_tracks USING (station)
