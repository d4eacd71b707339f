WITH {clean_plays}, {lc_songs}
SELECT a.station, b.station AS other_station, a.artist_lc, a.title_lc,
       sa.songs AS songs_station, sb.songs AS songs_other
FROM lc a JOIN lc b ON a.artist_lc = b.artist_lc AND a.title_lc = b.title_lc AND b.station <> a.station
JOIN sizes sa ON sa.station = a.station JOIN sizes sb ON sb.station = b.station
WHERE a.station = 'KQZX'
