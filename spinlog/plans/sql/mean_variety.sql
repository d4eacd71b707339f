WITH {clean_plays},
d AS (SELECT station, day, count(DISTINCT (artist, title)) AS songs FROM clean GROUP BY ALL),
m AS (SELECT station, strftime(day, '%Y-%m') AS month, count(DISTINCT (artist, title)) AS songs
      FROM clean GROUP BY ALL),
dd AS (SELECT station, CAST((2 * sum(songs) + count(*)) // (2 * count(*)) AS DOUBLE) AS avg_daily_songs
       FROM d GROUP BY station),
mm AS (SELECT station, avg(songs) AS avg_monthly_songs FROM m GROUP BY station)
SELECT dd.station, avg_daily_songs, avg_monthly_songs FROM dd JOIN mm USING (station)
