WITH {clean_plays}, {song_rank}
SELECT station, rank, artist, title, plays FROM ranked WHERE rank <= 200
