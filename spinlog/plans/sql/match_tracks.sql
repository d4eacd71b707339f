WITH {clean_plays}, {song_rank}, {enriched}
SELECT * EXCLUDE (response_id) FROM matches
