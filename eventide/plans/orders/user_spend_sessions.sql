-- Per-user sessions of orders at most 10 minutes apart.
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
), marked AS (
  SELECT *, CASE WHEN atime_ms - lag(atime_ms) OVER (PARTITION BY uid ORDER BY atime_ms, line_id) <= 600000 THEN 0 ELSE 1 END AS new_session
  FROM orders
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY uid ORDER BY atime_ms, line_id ROWS UNBOUNDED PRECEDING) AS s FROM marked
)
SELECT uid, to_timestamp(0) + to_microseconds(min(atime_ms) * 1000) AS session_start,
       to_timestamp(0) + to_microseconds((max(atime_ms) + 600000) * 1000) AS session_end,
       sum(money::DECIMAL(38,10))::DOUBLE AS total, count(*) AS orders
FROM numbered GROUP BY uid, s
