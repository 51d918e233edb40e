-- Money of each complete run of 5 consecutive orders of a user.
WITH split AS (
  SELECT line_id, arrived_at, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM order_lines
), typed AS (
  SELECT line_id, arrived_at, len(f) AS nf,
         CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS atime_ms,
         f[2] AS uid, f[3] AS pid,
         CASE WHEN regexp_full_match(f[4], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              THEN try_cast(trim(f[4]) AS DOUBLE) END AS money
  FROM split
), parsed AS (
  SELECT *, (nf >= 4 AND atime_ms IS NOT NULL AND money IS NOT NULL AND isfinite(money)) AS valid
  FROM typed
), orders AS (
  SELECT line_id, arrived_at, atime_ms, to_timestamp(0) + to_microseconds((atime_ms) * 1000) AS atime, uid, pid, money
  FROM parsed WHERE valid
), numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY uid ORDER BY line_id) - 1) // 5 AS window_no FROM orders
)
SELECT uid, window_no, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       sum(money::DECIMAL(38,10))::DOUBLE AS total
FROM numbered GROUP BY uid, window_no HAVING count(*) = 5
