-- Count per word and 10-minute arrival window.
WITH split AS (
  SELECT line_id, arrived_at,
         CASE WHEN regexp_full_match(line, ' +') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM text_lines
), tokens AS (
  SELECT line_id, arrived_at, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM split
), b AS (SELECT word, epoch_us(arrived_at) - (((epoch_us(arrived_at) % 600000000) + 600000000) % 600000000) AS ws FROM tokens)
SELECT word, to_timestamp(0) + to_microseconds(ws) AS window_start, to_timestamp(0) + to_microseconds(ws + 600000000) AS window_end, count(*) AS counts FROM b GROUP BY word, ws
