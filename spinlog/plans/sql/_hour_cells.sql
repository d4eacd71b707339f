cells AS (
  SELECT station, day - CAST(isodow(day) - 1 AS INTEGER) AS week,
         CAST(CASE WHEN hour(aired_at) = 0 THEN 24 ELSE hour(aired_at) END AS INTEGER) AS clock_hour,
         count(*) AS plays
  FROM clean WHERE dayname(day) = 'Monday' GROUP BY ALL)
