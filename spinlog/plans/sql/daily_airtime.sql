WITH {clean_plays},
daily AS (SELECT station, day, count(*) AS plays FROM clean GROUP BY station, day)
SELECT station, avg(plays) AS avg_daily_plays, avg(plays) * 3.3 / 1440 * 100 AS music_share_pct
FROM daily GROUP BY station
