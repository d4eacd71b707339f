WITH {clean_plays}, {song_rank}, {enriched}
, d AS (
  SELECT 'longest' AS direction, station, chart_rank, artist_name, track_name, duration_ms,
         row_number() OVER (ORDER BY duration_ms DESC, station, chart_rank) AS rank
  FROM enriched WHERE duration_ms IS NOT NULL
  UNION ALL
  SELECT 'shortest', station, chart_rank, artist_name, track_name, duration_ms,
         row_number() OVER (ORDER BY duration_ms ASC, station, chart_rank)
  FROM enriched WHERE duration_ms IS NOT NULL)
SELECT direction, CAST(rank AS INTEGER) AS rank, station, chart_rank, artist_name, track_name, duration_ms,
       ((20 * duration_ms + 60000) // 120000) / 10 AS minutes
FROM d WHERE rank <= 50
