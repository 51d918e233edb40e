-- Complete runs of 5 lines per word.
WITH split AS (
  SELECT line_id, arrived_at, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM socket_lines WHERE channel = 'word_counts'
), typed AS (
  SELECT line_id, arrived_at, len(f) AS nf, f[1] AS word, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS n FROM split
), lines AS (SELECT line_id, arrived_at, word, n FROM typed WHERE nf >= 2 AND n IS NOT NULL), numbered AS (SELECT *, (row_number() OVER (PARTITION BY word ORDER BY line_id) - 1) // 5 AS window_no FROM lines)
SELECT word, window_no, min(line_id) AS first_line_id, max(line_id) AS last_line_id, sum(n::BIGINT)::BIGINT AS total
FROM numbered GROUP BY word, window_no HAVING count(*) = 5
