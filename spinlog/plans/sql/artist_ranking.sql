WITH {clean_plays}
SELECT station, artist, count(*) AS plays,
       CAST(row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, artist) AS INTEGER) AS rank
FROM clean GROUP BY station, artist
