WITH {clean_plays}
SELECT station, strftime(day, '%Y-%m') AS month, count(DISTINCT (artist, title)) AS songs
FROM clean GROUP BY ALL
