-- Ten most frequent non-empty words per arrival hour.
WITH split AS (
  SELECT line_id, arrived_at,
         CASE WHEN regexp_full_match(line, ' +') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM text_lines
), tokens AS (
  SELECT line_id, arrived_at, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM split
), b AS (
  SELECT word, epoch_us(arrived_at) - (((epoch_us(arrived_at) % 3600000000) + 3600000000) % 3600000000) AS ws
  FROM tokens WHERE word <> ''
), c AS (SELECT ws, word, count(*) AS counts FROM b GROUP BY ws, word
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ws ORDER BY counts DESC, word) AS INTEGER) AS rank FROM c)
SELECT to_timestamp(0) + to_microseconds(ws) AS window_start, rank, word, counts FROM r WHERE rank <= 10
