-- Users by first active day and days since.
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
), days AS (
  SELECT DISTINCT uid, CAST(ts AS DATE) AS day FROM timed
), cohorts AS (SELECT uid, min(day) AS cohort_day FROM days GROUP BY uid)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, count(*) AS users
FROM days JOIN cohorts USING (uid) GROUP BY ALL
