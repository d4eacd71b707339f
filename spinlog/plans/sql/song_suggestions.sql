WITH {clean_plays}, {lc_songs},
weights AS (SELECT a.station AS station, b.station AS other,
                   (200 * count(*) + any_value(songs)) // (2 * any_value(songs)) AS weight
            FROM lc a JOIN lc b ON a.artist_lc = b.artist_lc AND a.title_lc = b.title_lc AND a.station <> b.station
            JOIN sizes ON sizes.station = b.station GROUP BY ALL),
heard AS (SELECT station AS other, lower(artist) AS artist_lc, lower(title) AS title_lc, count(*) AS plays FROM clean GROUP BY ALL),
reach AS (SELECT artist_lc, title_lc, count(*) AS stations FROM lc GROUP BY ALL),
scored AS (SELECT station, artist_lc, title_lc, CAST(sum(weight * plays) AS BIGINT) AS score
           FROM weights JOIN heard USING (other) GROUP BY ALL HAVING sum(weight * plays) > 0),
new AS (SELECT * FROM scored ANTI JOIN lc USING (station, artist_lc, title_lc))
SELECT station, CAST(row_number() OVER (PARTITION BY station ORDER BY score DESC, artist_lc, title_lc) AS INTEGER) AS rank,
       artist_lc, title_lc, score, stations
FROM new JOIN reach USING (artist_lc, title_lc)
QUALIFY row_number() OVER (PARTITION BY station ORDER BY score DESC, artist_lc, title_lc) <= 10
