lc AS (SELECT DISTINCT station, lower(artist) AS artist_lc, lower(title) AS title_lc FROM clean),
sizes AS (SELECT station, count(*) AS songs FROM lc GROUP BY station)
