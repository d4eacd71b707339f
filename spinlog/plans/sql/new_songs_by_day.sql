WITH {clean_plays}, {first}
SELECT station, first_day AS day, count(*) AS new_songs FROM first GROUP BY ALL
