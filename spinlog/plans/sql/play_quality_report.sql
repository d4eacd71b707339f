WITH {clean_plays},
a AS (SELECT *, strftime(make_timestamp(CAST(epoch_s AS BIGINT) * 1000000), '%Y-%m') AS m FROM airplays),
base AS (SELECT station, m AS month, count(*) AS rows,
                count(*) FILTER (WHERE artist IS NULL OR title IS NULL OR trim(artist, ' ') = '' OR trim(title, ' ') = '') AS blank_songs,
                count(*) FILTER (WHERE floor(human_date / 1000) > epoch_s + 86400) AS late_rows
         FROM a GROUP BY ALL),
dr AS (SELECT station, m AS month, count(*) AS n FROM (SELECT DISTINCT * FROM a) GROUP BY ALL),
sl AS (SELECT station, m AS month, count(*) AS slots, count(*) FILTER (WHERE songs > 1) AS conflicting_slots
       FROM (SELECT station, m, epoch_s, count(DISTINCT (artist, title)) AS songs FROM a GROUP BY ALL) GROUP BY ALL),
k AS (SELECT station, strftime(day, '%Y-%m') AS month, count(*) AS kept_plays FROM clean GROUP BY ALL)
SELECT base.station, base.month, rows, rows - dr.n AS exact_repeats, rows - sl.slots AS slot_collisions,
       conflicting_slots, blank_songs, late_rows, coalesce(kept_plays, 0) AS kept_plays
FROM base JOIN dr USING (station, month) JOIN sl USING (station, month) LEFT JOIN k USING (station, month)
