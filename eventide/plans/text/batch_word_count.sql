-- Words seen at least twice.
WITH split AS (
  SELECT line_id, arrived_at,
         CASE WHEN regexp_full_match(line, ' +') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM text_lines
), tokens AS (
  SELECT line_id, arrived_at, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM split
)
SELECT word, count(*) AS counts FROM tokens GROUP BY word HAVING count(*) >= 2 ORDER BY counts DESC, word
