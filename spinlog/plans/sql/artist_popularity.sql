WITH {clean_plays}, {song_rank}, {enriched}
SELECT station, artist_name, popularity, count(*) AS tracks FROM enriched GROUP BY ALL
