WITH {clean_plays}
SELECT * FROM clean
