WITH {clean_plays}
SELECT station, day, count(DISTINCT (artist, title)) AS songs FROM clean GROUP BY ALL
