WITH {clean_plays}, {song_rank}, {enriched}
, long AS (
  SELECT 'energy' AS feature, station, chart_rank, artist_name, track_name, CAST(energy AS DOUBLE) AS value FROM enriched
  UNION ALL SELECT 'danceability' AS feature, station, chart_rank, artist_name, track_name, CAST(danceability AS DOUBLE) AS value FROM enriched
  UNION ALL SELECT 'acousticness' AS feature, station, chart_rank, artist_name, track_name, CAST(acousticness AS DOUBLE) AS value FROM enriched
  UNION ALL SELECT 'liveness' AS feature, station, chart_rank, artist_name, track_name, CAST(liveness AS DOUBLE) AS value FROM enriched
  UNION ALL SELECT 'valence' AS feature, station, chart_rank, artist_name, track_name, CAST(valence AS DOUBLE) AS value FROM enriched
  UNION ALL SELECT 'loudness' AS feature, station, chart_rank, artist_name, track_name, CAST(loudness AS DOUBLE) AS value FROM enriched
  UNION ALL SELECT 'instrumentalness' AS feature, station, chart_rank, artist_name, track_name, CAST(instrumentalness AS DOUBLE) AS value FROM enriched
  UNION ALL SELECT 'tempo' AS feature, station, chart_rank, artist_name, track_name, CAST(tempo AS DOUBLE) AS value FROM enriched),
both_dirs AS (
  SELECT feature, 'highest' AS direction, station, chart_rank, artist_name, track_name, value,
         row_number() OVER (PARTITION BY feature ORDER BY value DESC, station, chart_rank) AS rank
  FROM long WHERE value IS NOT NULL
  UNION ALL
  SELECT feature, 'lowest', station, chart_rank, artist_name, track_name, value,
         row_number() OVER (PARTITION BY feature ORDER BY value ASC, station, chart_rank)
  FROM long WHERE value IS NOT NULL)
SELECT feature, direction, CAST(rank AS INTEGER) AS rank, station, chart_rank, artist_name, track_name, value
FROM both_dirs WHERE rank <= 50
