SELECT a.*, s.slot_rows
FROM airplays a
JOIN (SELECT station, epoch_s, count(*) AS slot_rows FROM airplays
      GROUP BY station, epoch_s HAVING count(*) > 1) s
  ON a.station = s.station AND a.epoch_s = s.epoch_s
