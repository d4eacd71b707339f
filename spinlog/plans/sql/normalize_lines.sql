WITH {tokens}
SELECT line_id, normalized FROM normalized
