WITH {clean_plays}, {song_rank}, {enriched}
SELECT * FROM enriched
