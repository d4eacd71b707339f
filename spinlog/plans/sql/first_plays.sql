WITH {clean_plays}, {first}
SELECT * FROM first
