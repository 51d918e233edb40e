-- Each valid number doubled as a 64-bit integer.
WITH split AS (
  SELECT line_id, arrived_at, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM socket_lines WHERE channel = 'numbers'
), typed AS (
  SELECT line_id, arrived_at, len(f) AS nf, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS INTEGER) END AS n FROM split
), lines AS (SELECT line_id, arrived_at, n FROM typed WHERE nf >= 1 AND n IS NOT NULL)
SELECT line_id, n, n::BIGINT * 2 AS doubled FROM lines
