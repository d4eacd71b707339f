WITH {clean_plays}, {song_rank}, {enriched}
SELECT m.station, count(*) AS chart_entries, count(m.response_id) AS searched,
       count(m.track_id) AS matched, count(f.track_id) AS with_features,
       coalesce(any_value(e.n), 0) AS enriched
FROM matches m LEFT JOIN feats f ON m.track_id = f.track_id
LEFT JOIN (SELECT station, count(*) AS n FROM enriched GROUP BY station) e ON e.station = m.station
GROUP BY m.station
