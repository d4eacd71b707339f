WITH {clean_plays}, {song_rank}, {enriched}
SELECT station, count(*) AS genre_rows, count(DISTINCT chart_rank) AS tracks
FROM genre_rows WHERE contains(genre, 'rap') OR contains(genre, 'hip') OR contains(genre, 'hop')
GROUP BY station
