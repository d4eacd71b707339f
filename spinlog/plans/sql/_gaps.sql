gaps AS (
  SELECT station, epoch_s - lag(epoch_s) OVER (PARTITION BY station, artist, title, day ORDER BY epoch_s) AS gap_s
  FROM clean)
