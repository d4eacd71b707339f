WITH {clean_plays}
SELECT * FROM (
  SELECT station, epoch_s, day, artist, title,
         count(*) OVER (PARTITION BY station, artist, title, day) AS plays_that_day
  FROM clean) WHERE plays_that_day >= 2
