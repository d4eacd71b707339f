WITH {clean_plays}, {seasonal}
SELECT * FROM seasonal
