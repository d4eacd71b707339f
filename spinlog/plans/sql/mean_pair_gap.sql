WITH {clean_plays}, {pairs}
SELECT station, avg(gap_hours) AS mean_gap_hours, count(*) AS pairs FROM pairs GROUP BY station
