WITH {clean_plays}, {lc_songs},
shared AS (SELECT a.station AS station_a, b.station AS station_b, count(*) AS shared_songs
           FROM lc a JOIN lc b ON a.artist_lc = b.artist_lc AND a.title_lc = b.title_lc AND a.station < b.station
           GROUP BY ALL)
SELECT station_a, station_b, shared_songs, sa.songs AS songs_a, sb.songs AS songs_b,
       CAST((200 * shared_songs + sa.songs) // (2 * sa.songs) AS BIGINT) AS pct_a,
       CAST((200 * shared_songs + sb.songs) // (2 * sb.songs) AS BIGINT) AS pct_b
FROM shared JOIN sizes sa ON sa.station = station_a JOIN sizes sb ON sb.station = station_b
