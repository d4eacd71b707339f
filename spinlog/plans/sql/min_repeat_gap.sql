WITH {clean_plays}, {gaps}
SELECT station, min(gap_s) AS min_gap_s, avg(gap_s) / 3600 AS mean_gap_hours, count(*) AS repeats
FROM gaps WHERE gap_s IS NOT NULL GROUP BY station
