pairs AS (
  SELECT p.station, p.artist, p.title,
         CAST(floor(abs(p.epoch_s - q.epoch_s) / 3600 + 0.5) AS BIGINT) AS gap_hours
  FROM clean p JOIN clean q
    ON p.station = q.station AND p.artist = q.artist AND p.title = q.title AND p.day = q.day
   AND p.epoch_s <> q.epoch_s)
