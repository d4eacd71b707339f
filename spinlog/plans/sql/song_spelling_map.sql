WITH {clean_plays},
spelled AS (SELECT artist, title, count(*) AS plays, nfc_normalize(lower(trim(artist, ' '))) AS a,
                   nfc_normalize(lower(trim(title, ' '))) AS t FROM clean GROUP BY ALL)
SELECT artist, title, plays, first_value(artist) OVER best AS song_artist, first_value(title) OVER best AS song_title,
       CAST(sum(plays) OVER song AS BIGINT) AS song_plays, count(*) OVER song AS spellings
FROM spelled WINDOW song AS (PARTITION BY a, t), best AS (PARTITION BY a, t ORDER BY plays DESC, artist, title)
