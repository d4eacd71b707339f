WITH {clean_plays}, {seasonal}
SELECT c.station, t.rank AS chart_rank, c.artist, c.title, strftime(c.day, '%Y-%m') AS month,
       count(*) AS plays
FROM clean c JOIN seasonal t ON c.station = t.station AND c.artist = t.artist AND c.title = t.title
GROUP BY ALL
