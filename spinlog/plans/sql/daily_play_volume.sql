WITH {clean_plays}
SELECT station, day, count(*) AS plays FROM clean GROUP BY station, day
