WITH {clean_plays}, {song_rank}
SELECT station, artist, title, plays, rank FROM ranked
