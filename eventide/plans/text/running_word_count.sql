-- Running count of each token in (line_id, pos) order.
WITH split AS (
  SELECT line_id, arrived_at,
         CASE WHEN regexp_full_match(line, ' +') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM text_lines
), tokens AS (
  SELECT line_id, arrived_at, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM split
)
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS running_count FROM tokens
