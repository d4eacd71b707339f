top10 AS (SELECT station, rank, artist, title FROM ranked WHERE rank <= 10)
