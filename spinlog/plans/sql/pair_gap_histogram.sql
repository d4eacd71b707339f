WITH {clean_plays}, {pairs}
SELECT station, artist, title, gap_hours, count(*) AS pairs FROM pairs GROUP BY ALL
