WITH {clean_plays}, {daily_song}
SELECT station, avg(plays) AS mean_plays, max(plays) AS max_plays, count(*) AS song_days
FROM daily GROUP BY station
