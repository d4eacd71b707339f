SELECT station, CAST(epoch_s AS BIGINT) AS epoch_s,
       strftime(make_timestamp(CAST(epoch_s AS BIGINT) * 1000000), '%Y-%m-%d %H') AS hour_label,
       count(*) AS rows
FROM airplays
WHERE epoch_s >= epoch(TIMESTAMP '2016-04-18 00:00:00') AND epoch_s < epoch(TIMESTAMP '2016-04-19 00:00:00')
GROUP BY ALL
