WITH tries AS (
  SELECT search_key, fetched_at, response_id, http_status = 200 AND body IS NOT NULL AND json_valid(body) AS ok FROM search_responses),
firsts AS (
  SELECT search_key, count(*) AS attempts, min(fetched_at) AS begun,
         min(struct_pack(f := fetched_at, r := response_id)) FILTER (WHERE ok) AS first
  FROM tries GROUP BY search_key)
SELECT f.search_key, f.attempts,
       (SELECT count(*) FROM tries t WHERE t.search_key = f.search_key
          AND (f.first IS NULL OR struct_pack(f := t.fetched_at, r := t.response_id) < f.first)) AS failures,
       f.first.f AS first_usable_at, (epoch_us(f.first.f) - epoch_us(f.begun)) / 1e6 AS delay_s
FROM firsts f
