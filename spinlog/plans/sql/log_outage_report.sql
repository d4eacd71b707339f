WITH logged AS (SELECT station, CAST(floor(epoch_s / 3600) AS BIGINT) AS hour, count(*) AS n FROM airplays GROUP BY ALL),
spans AS (SELECT station, min(hour) AS begun, (SELECT max(hour) FROM logged) AS latest FROM logged GROUP BY station),
hours AS (SELECT station, unnest(range(begun, latest + 1)) AS hour FROM spans),
filled AS (SELECT station, hour, n, avg(coalesce(n, 0)) OVER (PARTITION BY station, hour % 24) AS usual
           FROM hours LEFT JOIN logged USING (station, hour)),
empty AS (SELECT *, hour - row_number() OVER (PARTITION BY station ORDER BY hour) AS run FROM filled WHERE n IS NULL)
SELECT station, make_timestamp(min(hour) * 3600000000) AS first_hour, count(*) AS hours, sum(usual) AS expected_rows
FROM empty GROUP BY station, run
