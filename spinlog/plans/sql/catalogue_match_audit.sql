WITH {clean_plays}, {items},
songs AS (SELECT artist, title, count(*) AS plays, lower(trim(artist, ' ')) AS a, lower(trim(title, ' ')) AS t FROM clean GROUP BY ALL),
judged AS (
  SELECT artist, title, plays, items, nullif(coalesce(list_position(list_transform(items, lambda i: coalesce(
           (lower(trim(i.name, ' ')) = t OR starts_with(lower(trim(i.name, ' ')), t || ' - '))
           AND list_contains(list_transform(i.artists, lambda x: lower(trim(x.name, ' '))), a), false)), true), 0), 0) AS place
  FROM songs JOIN answered ON search_key = artist || '  ' || title WHERE len(items) > 0)
SELECT artist, title, plays, CAST(len(items) AS INTEGER) AS hits, items[1].id AS first_track_id,
       CAST(place - 1 AS INTEGER) AS right_position, items[place].id AS right_track_id
FROM judged
