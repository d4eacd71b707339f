WITH rows AS (SELECT line_id, string_split(line, ',') AS f FROM phishing_lines
              WHERE NOT starts_with(line, 'having_IP_Address')),
ex AS (SELECT line_id FROM rows
       WHERE len(f) >= 2 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+')))),
u AS (SELECT line_id, CAST(CAST(('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8)) AS UBIGINT) AS DOUBLE) / 4294967296.0 AS u FROM ex)
SELECT line_id, u, u < 0.7 AS in_train FROM u
