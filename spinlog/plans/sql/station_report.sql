WITH {clean_plays}, {daily_song},
t AS (SELECT station, count(*) AS plays, count(DISTINCT (artist, title)) AS songs, count(DISTINCT day) AS active_days
      FROM clean GROUP BY station),
v AS (SELECT station, avg(songs) AS avg_daily_songs FROM
        (SELECT station, day, count(DISTINCT (artist, title)) AS songs FROM clean GROUP BY ALL) GROUP BY station),
r AS (SELECT station, avg(plays) AS mean_rotation, max(plays) AS max_daily_song_plays FROM daily GROUP BY station),
ar AS (SELECT station, artist AS top_artist FROM
        (SELECT station, artist, row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, artist) AS rn
         FROM clean GROUP BY station, artist) WHERE rn = 1),
m AS (SELECT * FROM t JOIN v USING (station) JOIN r USING (station) JOIN ar USING (station))
SELECT coalesce(m.station, s.station) AS station, s.name, s.format,
       coalesce(plays, 0) AS plays, coalesce(songs, 0) AS songs, coalesce(active_days, 0) AS active_days,
       plays / active_days AS avg_daily_plays, avg_daily_songs, mean_rotation,
       coalesce(max_daily_song_plays, 0) AS max_daily_song_plays, top_artist
FROM m FULL JOIN stations s ON m.station = s.station
