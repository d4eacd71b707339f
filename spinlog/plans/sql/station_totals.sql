WITH {clean_plays}
SELECT station, count(*) AS plays, count(DISTINCT (artist, title)) AS songs
FROM clean GROUP BY station
