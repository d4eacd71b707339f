WITH {clean_plays}, {daily_song},
h AS (SELECT station, plays AS plays_per_day, count(*) AS song_days FROM daily GROUP BY ALL)
SELECT station, plays_per_day, song_days,
       100.0 * song_days / sum(song_days) OVER (PARTITION BY station) AS share_pct
FROM h
