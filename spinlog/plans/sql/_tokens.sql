normalized AS (SELECT line_id, station, regexp_replace(regexp_replace(lower(line), '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[^a-z0-9 \t\n\r\f\x0B]', '', 'g') AS normalized FROM notes_lines),
toks AS (SELECT line_id, station,
                list_filter(regexp_split_to_array(normalized, '[ \t\n\r\f\x0B]+'), lambda x: x <> '') AS words
         FROM normalized),
tokens AS (SELECT line_id, station, unnest(range(len(words))) AS position, unnest(words) AS token FROM toks)
