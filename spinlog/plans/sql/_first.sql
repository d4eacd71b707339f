first AS (
  SELECT station, artist, title, min(epoch_s) AS first_epoch_s,
         CAST(DATE '1970-01-01' + CAST(floor(min(epoch_s) / 86400) AS INTEGER) AS DATE) AS first_day
  FROM clean GROUP BY ALL)
