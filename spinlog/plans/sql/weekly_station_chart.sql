WITH {clean_plays},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY station, week ORDER BY plays DESC, artist, title) AS INTEGER) AS rank
  FROM (SELECT station, CAST(date_trunc('week', day) AS DATE) AS week, artist, title, count(*) AS plays FROM clean GROUP BY ALL)),
charts AS (SELECT * FROM ranked WHERE rank <= 10)
SELECT c.station, c.week, c.rank, c.artist, c.title, c.plays,
       max(p.rank) FILTER (WHERE p.week = c.week - 7) AS previous_rank,
       min(p.rank) AS peak_rank, count(*) AS weeks_charted
FROM charts c JOIN charts p ON p.station IS NOT DISTINCT FROM c.station AND p.artist = c.artist AND p.title = c.title AND p.week <= c.week
GROUP BY ALL
