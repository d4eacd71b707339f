hits AS (
  SELECT a.station AS station_a, b.station AS station_b, a.artist, a.title, a.rank AS rank_a, b.rank AS rank_b
  FROM top10 a JOIN top10 b ON a.artist = b.artist AND a.title = b.title AND a.station < b.station)
