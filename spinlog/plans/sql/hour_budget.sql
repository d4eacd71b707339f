WITH {clean_plays}, {hour_cells},
s AS (SELECT station, sum(plays) AS s, count(*) AS w FROM cells WHERE clock_hour = 12 GROUP BY station)
SELECT station, s / w AS mean_plays,
       CAST((2 * 33 * s + 10 * w) // (20 * w) AS DOUBLE) AS music_minutes,
       CAST(55 - (2 * 33 * s + 10 * w) // (20 * w) AS DOUBLE) AS ad_minutes,
       CAST((2 * 3300 * s + 600 * w) // (1200 * w) AS DOUBLE) AS music_share_pct
FROM s
