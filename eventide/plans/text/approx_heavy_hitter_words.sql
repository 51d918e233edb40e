-- Words with at least 0.1% of the non-empty tokens, counted exactly.
WITH split AS (
  SELECT line_id, arrived_at,
         CASE WHEN regexp_full_match(line, ' +') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM text_lines
), tokens AS (
  SELECT line_id, arrived_at, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM split
), w AS (SELECT word FROM tokens WHERE word <> '')
SELECT word, count(*) AS counts_estimate FROM w GROUP BY word
HAVING count(*) >= 0.001 * (SELECT count(*) FROM w)
