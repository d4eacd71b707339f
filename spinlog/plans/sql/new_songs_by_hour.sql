WITH {clean_plays}, {first}
SELECT station, CAST(floor((first_epoch_s % 86400) / 3600) AS INTEGER) AS hour, count(*) AS new_songs
FROM first GROUP BY ALL
