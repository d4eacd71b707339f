WITH {clean_plays}, {song_rank}, {top10}, {hits}
SELECT * FROM hits
