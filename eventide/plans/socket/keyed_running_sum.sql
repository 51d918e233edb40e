-- Running total of n per (key1, key2) in arrival order.
WITH split AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM socket_lines WHERE channel = 'counters'
), typed AS (
  SELECT line_id, len(f) AS nf, f[1] AS key1, f[2] AS key2, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS n FROM split
)
SELECT line_id, key1, key2, n,
       sum(n::BIGINT) OVER (PARTITION BY key1, key2 ORDER BY line_id ROWS UNBOUNDED PRECEDING)::BIGINT AS running_sum
FROM typed WHERE nf >= 3 AND n IS NOT NULL
