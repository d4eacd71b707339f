WITH {clean_plays}, {song_rank}, {enriched}
SELECT station, genre, count(*) AS rows FROM genre_rows GROUP BY ALL
