WITH {clean_plays}
SELECT station, CAST(rank AS INTEGER) AS rank, epoch_s,
       strftime(aired_at, '%Y-%m-%d-%H') AS hour_label, artist, title
FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY epoch_s) AS rank FROM clean)
WHERE rank <= 10
