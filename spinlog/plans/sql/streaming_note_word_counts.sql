WITH {tokens}
SELECT token AS word, count(*) AS occurrences FROM tokens GROUP BY token
