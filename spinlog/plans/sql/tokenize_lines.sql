WITH {tokens}
SELECT line_id, CAST(position AS INTEGER) AS position, token FROM tokens
