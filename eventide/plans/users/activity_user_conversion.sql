-- Users with a view, with a later click, and with a participation after such a click.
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
)
SELECT v.aid, count(DISTINCT v.uid) AS viewers, count(DISTINCT c.uid) AS clickers, count(DISTINCT p.uid) AS participants
FROM (SELECT aid, uid, min(ts) AS ts FROM timed WHERE event_type = 1 GROUP BY aid, uid) v
LEFT JOIN timed c ON c.event_type = 2 AND c.aid = v.aid AND c.uid = v.uid AND c.ts >= v.ts
LEFT JOIN timed p ON p.event_type = 3 AND p.aid = c.aid AND p.uid = c.uid AND p.ts >= c.ts
GROUP BY v.aid
