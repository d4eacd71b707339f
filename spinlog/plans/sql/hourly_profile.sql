WITH {clean_plays}, {hour_cells}
SELECT station, clock_hour,
       CAST((2 * sum(plays) + count(*)) // (2 * count(*)) AS DOUBLE) AS avg_plays
FROM cells GROUP BY station, clock_hour
