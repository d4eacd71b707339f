WITH {clean_plays}, {song_rank}, {enriched}
SELECT station, avg(duration_ms / 60000) AS mean_minutes,
       avg(duration_ms / 60000 + ((2 * (duration_ms % 60000) + 10000) // 20000) / 10) AS report_minutes,
       count(*) AS tracks
FROM enriched WHERE duration_ms IS NOT NULL GROUP BY station
