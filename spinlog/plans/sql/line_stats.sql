SELECT count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE line <> '' AND regexp_full_match(line, '[ \t]+')) AS blank_lines
FROM notes_lines
