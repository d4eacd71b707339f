WITH {clean_plays},
r AS (SELECT lower(artist) AS artist_lc, lower(title) AS title_lc, count(DISTINCT station) AS stations,
             count(*) AS plays FROM clean GROUP BY ALL)
SELECT * FROM r WHERE stations = (SELECT max(stations) FROM r)
