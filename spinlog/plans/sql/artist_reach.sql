WITH {clean_plays}
SELECT lower(artist) AS artist_lc, count(DISTINCT station) AS stations, count(*) AS plays,
       count(DISTINCT lower(title)) AS songs, min(day) AS first_day, max(day) AS last_day
FROM clean GROUP BY 1
