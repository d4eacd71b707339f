WITH {clean_plays}, {first}
SELECT station, dayname(first_day) AS weekday, count(*) AS new_songs FROM first GROUP BY ALL
