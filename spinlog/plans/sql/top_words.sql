WITH {tokens}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, token) AS INTEGER) AS rank, token AS word, count(*) AS occurrences
FROM tokens GROUP BY token QUALIFY rank <= 15
