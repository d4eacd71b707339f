WITH {clean_plays},
life AS (SELECT station, artist, title, min(day) AS first_day, max(day) AS last_day, count(*) AS plays,
                count(DISTINCT day) AS active_days FROM clean GROUP BY ALL),
monthly AS (SELECT station, artist, title, strftime(day, '%Y-%m') AS peak_month, count(*) AS peak_plays,
                   row_number() OVER (PARTITION BY station, artist, title ORDER BY count(*) DESC, strftime(day, '%Y-%m')) AS rn
            FROM clean GROUP BY station, artist, title, strftime(day, '%Y-%m'))
SELECT l.*, m.peak_month, m.peak_plays
FROM life l JOIN monthly m USING (station, artist, title) WHERE m.rn = 1
