WITH {clean_plays}, {items},
monthly AS (SELECT station, artist, title, strftime(day, '%Y-%m') AS month, count(*) AS n FROM clean GROUP BY ALL),
months AS (SELECT month, row_number() OVER (ORDER BY month) AS nr FROM (SELECT DISTINCT month FROM monthly)),
to_date AS (SELECT nr, station, artist, title, sum(n) AS plays
            FROM months JOIN monthly ON monthly.month <= months.month GROUP BY ALL),
charted AS (SELECT * FROM to_date
            QUALIFY row_number() OVER (PARTITION BY nr, station ORDER BY plays DESC, artist, title) <= 200),
listed AS (SELECT DISTINCT nr, station, items[1].uri AS uri FROM charted JOIN answered ON search_key = artist || '  ' || title
           WHERE items[1].uri IS NOT NULL),
changes AS (
  SELECT nr, station, uri, 'add' AS action FROM listed
  ANTI JOIN (SELECT nr + 1 AS nr, station, uri FROM listed) USING (nr, station, uri)
  UNION ALL
  SELECT nr, station, uri, 'remove' FROM (SELECT nr + 1 AS nr, station, uri FROM listed) ANTI JOIN listed USING (nr, station, uri))
SELECT station, month, uri, action FROM changes JOIN months USING (nr)
