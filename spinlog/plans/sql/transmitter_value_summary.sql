SELECT (SELECT list_sort(list(DISTINCT transmitters)) FROM stations) AS distinct_values,
       (SELECT CAST(product(transmitters) AS DOUBLE) FROM stations) AS product,
       (SELECT CAST(sum(transmitters) AS BIGINT) FROM stations) AS total,
       (SELECT list(transmitters ORDER BY transmitters DESC) FROM (SELECT transmitters FROM stations ORDER BY transmitters DESC LIMIT 3)) AS top3,
       (SELECT list(transmitters ORDER BY station) FROM (SELECT station, transmitters FROM stations ORDER BY station LIMIT 2)) AS first2
