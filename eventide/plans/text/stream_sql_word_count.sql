-- Retraction changelog of the running word count.
WITH split AS (
  SELECT line_id, arrived_at,
         CASE WHEN regexp_full_match(line, ' +') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM text_lines
), tokens AS (
  SELECT line_id, arrived_at, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM split
), counted AS (
  SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS k FROM tokens
)
SELECT line_id, pos, false AS is_add, word, k - 1 AS counts FROM counted WHERE k > 1
UNION ALL
SELECT line_id, pos, true AS is_add, word, k AS counts FROM counted
