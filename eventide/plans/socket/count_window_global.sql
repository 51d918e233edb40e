-- Complete runs of 5 numbers over the whole channel.
WITH split AS (
  SELECT line_id, arrived_at, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM socket_lines WHERE channel = 'numbers'
), typed AS (
  SELECT line_id, arrived_at, len(f) AS nf, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS INTEGER) END AS n FROM split
), lines AS (SELECT line_id, arrived_at, n FROM typed WHERE nf >= 1 AND n IS NOT NULL), numbered AS (SELECT *, (row_number() OVER (ORDER BY line_id) - 1) // 5 AS window_no FROM lines)
SELECT window_no, min(line_id) AS first_line_id, max(line_id) AS last_line_id, sum(n::BIGINT)::BIGINT AS total
FROM numbered GROUP BY window_no HAVING count(*) = 5
