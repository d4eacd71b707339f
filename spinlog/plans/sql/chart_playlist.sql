WITH {clean_plays}, {song_rank}, {enriched}
SELECT station, rank AS chart_rank, track_uri AS uri FROM matches WHERE track_uri IS NOT NULL
