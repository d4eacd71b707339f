WITH rows AS (SELECT line_id, string_split(line, ',') AS f FROM phishing_lines
              WHERE NOT starts_with(line, 'having_IP_Address'))
SELECT line_id, CASE WHEN CAST(f[len(f)] AS INTEGER) = 1 THEN 1.0 ELSE 0.0 END AS label,
       list_transform(f[1:len(f) - 1], lambda x: CAST(x AS DOUBLE)) AS features
FROM rows
WHERE len(f) >= 2 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+')))
