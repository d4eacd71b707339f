daily AS (SELECT station, artist, title, day, count(*) AS plays FROM clean GROUP BY ALL)
