WITH {clean_plays}, {song_rank}, {top10}, {hits}
SELECT artist, title, strftime(day, '%Y-%m') AS month, count(*) AS plays
FROM clean WHERE artist IN (SELECT artist FROM hits) GROUP BY ALL
