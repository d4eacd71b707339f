WITH {clean_plays},
debuts AS (SELECT station, lower(artist) AS artist, lower(title) AS title, min(epoch_s) AS debut FROM clean GROUP BY ALL),
network AS (SELECT artist, title, min(debut) AS first FROM debuts GROUP BY ALL HAVING count(*) >= 2)
SELECT station, count(*) AS shared_songs, count(*) FILTER (debut = first) AS led, avg((debut - first) / 86400) AS mean_lag_days
FROM debuts JOIN network USING (artist, title) WHERE strftime(make_timestamp(first * 1000000), '%Y-%m') > '2016-04' GROUP BY station
