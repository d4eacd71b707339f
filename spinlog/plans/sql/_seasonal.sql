seasonal AS (
  SELECT station, CAST(row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, artist, title) AS INTEGER) AS rank,
         artist, title, count(*) AS plays
  FROM clean WHERE day BETWEEN DATE '2016-07-01' AND DATE '2016-08-31'
  GROUP BY station, artist, title
  QUALIFY rank <= 10)
