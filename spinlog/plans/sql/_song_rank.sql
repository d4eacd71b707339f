ranked AS (
  SELECT station, artist, title, count(*) AS plays,
         CAST(row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, artist, title) AS INTEGER) AS rank
  FROM clean GROUP BY station, artist, title)
