WITH {clean_plays}, {song_rank}, {enriched}
SELECT station, count(DISTINCT genre) AS genres FROM genre_rows GROUP BY station
