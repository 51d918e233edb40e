-- Each order joined to all earlier records of its user; the newest one gets the credit.
WITH recs AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM activity_feed
), split AS (
  SELECT *, string_split(regexp_replace(msg_value, ',+$', ''), ',') AS f FROM recs WHERE msg_value IS NOT NULL
), valid AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, f[1] AS uid, f[2] AS aid, f[3] AS time, CAST(f[4] AS INTEGER) AS event_type
  FROM split WHERE len(f) >= 5 AND regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL
), timed AS (
  SELECT *, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS ts FROM valid
  WHERE regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), lines AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM order_lines
), typed AS (
  SELECT line_id, f[2] AS uid, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS atime_ms,
         CASE WHEN regexp_full_match(f[4], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN try_cast(trim(f[4]) AS DOUBLE) END AS money
  FROM lines WHERE len(f) >= 4
), orders AS (
  SELECT * FROM typed WHERE isfinite(money) AND atime_ms BETWEEN -62135596800000 AND 253402300799999
), credited AS (
  SELECT o.line_id, o.money, arg_max(t.aid, (epoch_ms(t.ts), t.kafka_ts, t.topic, t.kafka_partition, t.kafka_offset)) AS aid
  FROM orders o LEFT JOIN timed t ON t.uid = o.uid AND epoch_ms(t.ts) <= o.atime_ms
  GROUP BY o.line_id, o.money
)
SELECT aid, count(*) AS orders, sum(money::DECIMAL(38,10))::DOUBLE AS revenue FROM credited GROUP BY aid
