WITH {clean_plays}, {song_rank}, {enriched}
SELECT station, genre, count(*) AS rows
FROM genre_rows WHERE contains(genre, 'rap') OR contains(genre, 'hip') OR contains(genre, 'hop')
GROUP BY ALL HAVING count(*) > 50
