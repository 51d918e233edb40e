-- Spend of each 10 s window with late orders: what was emitted, what came late, and both.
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
  FROM parsed WHERE valid AND atime_ms BETWEEN -62135596800000 AND 253402300799999
), replay AS (
  SELECT *, atime_ms - (((atime_ms % 10000) + 10000) % 10000) AS ws,
         max(atime_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM orders
), judged AS (
  SELECT *, money::DECIMAL(38,10) AS amount, coalesce(ws + 9999 <= wm, false) AS late FROM replay
)
SELECT uid, to_timestamp(0) + to_microseconds(ws * 1000) AS window_start, to_timestamp(0) + to_microseconds((ws + 10000) * 1000) AS window_end,
       (sum(amount) FILTER (NOT late))::DOUBLE AS emitted_total, count(*) FILTER (late) AS late_orders,
       (sum(amount) FILTER (late))::DOUBLE AS late_total, sum(amount)::DOUBLE AS corrected_total
FROM judged GROUP BY uid, ws HAVING count(*) FILTER (late) > 0
