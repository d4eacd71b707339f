WITH {tokens}
SELECT station, CAST(row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, token) AS INTEGER) AS rank,
       token AS word, count(*) AS occurrences
FROM tokens GROUP BY station, token QUALIFY rank <= 10
