WITH {clean_plays}
SELECT s.format, count(*) AS plays, count(DISTINCT c.station) AS stations
FROM clean c LEFT JOIN stations s ON c.station = s.station GROUP BY s.format
