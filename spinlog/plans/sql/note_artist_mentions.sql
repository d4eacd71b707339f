WITH {clean_plays}, {tokens},
named AS (SELECT artist, array_to_string(list_filter(regexp_split_to_array(
            regexp_replace(lower(artist), '[^a-z0-9 \t\n\r\f\x0B]', '', 'g'), '[ \t\n\r\f\x0B]+'), lambda x: x <> ''), ' ') AS name
          FROM (SELECT DISTINCT artist FROM clean)),
texts AS (SELECT n.station, note_id, posted_at, ' ' || array_to_string(words, ' ') || ' ' AS line
          FROM notes_lines n JOIN toks USING (line_id)),
mentions AS (SELECT DISTINCT station, note_id, posted_at, epoch(posted_at) AS posted, name
             FROM texts JOIN (SELECT DISTINCT name FROM named WHERE name <> '') ON contains(line, ' ' || name || ' ')),
plays AS (SELECT station, epoch_s, name FROM clean JOIN named USING (artist)),
around AS (SELECT m.station, m.name, note_id, posted_at, 
                  count(*) FILTER (epoch_s < posted) AS earlier, count(*) FILTER (epoch_s >= posted) AS later
           FROM mentions m LEFT JOIN plays p ON p.station = m.station AND p.name = m.name
             AND epoch_s >= posted - 604800 AND epoch_s < posted + 604800 GROUP BY ALL)
SELECT station, name AS artist, count(*) AS notes, CAST(sum(earlier) AS BIGINT) AS plays_before, CAST(sum(later) AS BIGINT) AS plays_after
FROM around GROUP BY ALL
