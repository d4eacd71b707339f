SELECT format, CAST(sum(transmitters) AS BIGINT) AS transmitters, list_sort(list(station)) AS stations
FROM stations GROUP BY format
