WITH {clean_plays}, {song_rank}, {enriched}
SELECT station, count(*) AS tracks,
       ((20 * sum(popularity) + count(popularity)) // (2 * count(popularity))) / 10 AS avg_popularity
FROM enriched GROUP BY station
