WITH t AS (SELECT unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS token FROM notes_lines)
SELECT row_number() OVER (ORDER BY token) AS rank, token FROM t
QUALIFY rank <= (SELECT count(*) FROM notes_lines)
