slot_winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT station, CAST(epoch_s AS BIGINT) AS epoch_s, human_date, artist, title, all_artists,
           row_number() OVER (PARTITION BY station, epoch_s
             ORDER BY human_date, artist NULLS FIRST, title NULLS FIRST, all_artists NULLS FIRST) AS rn
    FROM airplays) WHERE rn = 1),
clean AS (
  SELECT station, epoch_s, make_timestamp(epoch_s * 1000000) AS aired_at,
         CAST(DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS DATE) AS day,
         human_date, artist, title, all_artists
  FROM slot_winners
  WHERE artist IS NOT NULL AND title IS NOT NULL
    AND trim(artist, ' ') <> '' AND trim(title, ' ') <> '')
