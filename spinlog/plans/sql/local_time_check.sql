WITH l AS (
  SELECT a.*, make_timestamp((CAST(a.epoch_s AS BIGINT) + CAST(s.utc_offset_min AS BIGINT) * 60) * 1000000) AS lt
  FROM airplays a LEFT JOIN stations s ON a.station = s.station)
SELECT station, count(*) AS rows,
       count(*) FILTER (WHERE lt IS NOT NULL AND year = year(lt) AND month = month(lt) AND day = day(lt)
                        AND hour = hour(lt) AND minute = minute(lt)) AS agreeing,
       count(*) - count(*) FILTER (WHERE lt IS NOT NULL AND year = year(lt) AND month = month(lt)
                        AND day = day(lt) AND hour = hour(lt) AND minute = minute(lt)) AS disagreeing
FROM l GROUP BY station
