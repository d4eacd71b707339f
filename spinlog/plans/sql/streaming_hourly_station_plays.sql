SELECT station, make_timestamp((CAST(epoch_s AS BIGINT) - CAST(epoch_s AS BIGINT) % 3600) * 1000000) AS hour_start,
       count(*) AS rows, count(DISTINCT epoch_s) AS distinct_seconds
FROM airplays GROUP BY ALL
