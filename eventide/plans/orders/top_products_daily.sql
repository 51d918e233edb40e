-- Ten products with the most revenue per UTC day.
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
), daily AS (
  SELECT DATE '1970-01-01' + CAST(floor(atime_ms / 86400000) AS INTEGER) AS day, pid,
         sum(money::DECIMAL(38,10))::DOUBLE AS revenue
  FROM orders GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY revenue DESC, pid) AS INTEGER) AS rank FROM daily
)
SELECT day, rank, pid, revenue FROM ranked WHERE rank <= 10
