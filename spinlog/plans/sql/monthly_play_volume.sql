WITH {clean_plays}
SELECT station, strftime(day, '%Y-%m') AS month, count(*) AS plays FROM clean GROUP BY ALL
