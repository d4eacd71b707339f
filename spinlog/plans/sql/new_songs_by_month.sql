WITH {clean_plays}, {first}
SELECT station, strftime(first_day, '%Y-%m') AS month, count(*) AS new_songs FROM first GROUP BY ALL
