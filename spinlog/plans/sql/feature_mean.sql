WITH {clean_plays}, {song_rank}, {enriched}
, long AS (
  SELECT station, 'danceability' AS feature, danceability AS value FROM enriched
  UNION ALL SELECT station, 'valence', valence FROM enriched
  UNION ALL SELECT station, 'energy', energy FROM enriched),
b AS (SELECT station, feature, sum(k) AS s, count(*) AS n
      FROM (SELECT DISTINCT station, feature, CAST(round(value * 10) AS BIGINT) AS k FROM long WHERE value IS NOT NULL)
      GROUP BY ALL),
t AS (SELECT station, feature, avg(value) AS track_mean FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT station, feature,
       CASE WHEN feature = 'energy' THEN s / (10 * n)
            ELSE ((200 * s + 10 * n) // (20 * n)) / 100 END AS bucket_mean,
       track_mean
FROM b JOIN t USING (station, feature)
