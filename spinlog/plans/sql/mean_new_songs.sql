WITH {clean_plays}, {first},
m AS (SELECT station, strftime(first_day, '%Y-%m') AS month, count(*) AS new_songs FROM first GROUP BY ALL)
SELECT station, avg(new_songs) AS avg_monthly_new_songs, count(*) AS months
FROM m WHERE month > '2016-04' GROUP BY station
