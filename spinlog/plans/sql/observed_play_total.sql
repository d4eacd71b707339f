WITH {clean_plays}
SELECT station, count(*) AS plays FROM clean GROUP BY station
