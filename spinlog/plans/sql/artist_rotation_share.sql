WITH {clean_plays},
m AS (SELECT station, strftime(day, '%Y-%m') AS month, artist, count(*) AS plays FROM clean GROUP BY ALL),
t AS (SELECT station, month, sum(plays) AS plays, count(*) AS artists FROM m GROUP BY ALL),
k AS (SELECT station, month, sum(plays) AS top_artist_plays FROM (
        SELECT *, row_number() OVER (PARTITION BY station, month ORDER BY plays DESC, artist) AS rn FROM m)
      WHERE rn <= 10 GROUP BY ALL)
SELECT t.station, t.month, t.plays, t.artists, k.top_artist_plays,
       100.0 * k.top_artist_plays / t.plays AS top_share_pct
FROM t JOIN k USING (station, month)
