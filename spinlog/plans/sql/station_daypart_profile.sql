WITH {clean_plays}
SELECT station, dayname(day) AS weekday,
       CASE floor((epoch_s % 86400) / 21600) WHEN 0 THEN 'night' WHEN 1 THEN 'morning' WHEN 2 THEN 'midday' ELSE 'evening' END AS daypart,
       count(*) AS plays, count(DISTINCT (artist, title)) AS songs
FROM clean GROUP BY ALL
