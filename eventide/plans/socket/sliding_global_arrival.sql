-- Sum of numbers over 10 s arrival windows sliding every 5 s.
WITH split AS (
  SELECT line_id, arrived_at, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM socket_lines WHERE channel = 'numbers'
), typed AS (
  SELECT line_id, arrived_at, len(f) AS nf, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS INTEGER) END AS n FROM split
), lines AS (SELECT line_id, arrived_at, n FROM typed WHERE nf >= 1 AND n IS NOT NULL), b AS (
  SELECT n, epoch_us(arrived_at) - (((epoch_us(arrived_at) % 5000000) + 5000000) % 5000000) - k * 5000000 AS ws
  FROM lines, range(2) AS r(k)
)
SELECT to_timestamp(0) + to_microseconds(ws) AS window_start, to_timestamp(0) + to_microseconds(ws + 10000000) AS window_end, sum(n::BIGINT)::BIGINT AS total
FROM b GROUP BY ws
