WITH {clean_plays}, {daily_song}
SELECT * FROM daily
