-- Valid records with the current activity name.
WITH recs AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM activity_feed
), split AS (
  SELECT *, string_split(regexp_replace(msg_value, ',+$', ''), ',') AS f FROM recs WHERE msg_value IS NOT NULL
), typed AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, msg_value, len(f) AS nf,
         f[1] AS uid, f[2] AS aid, f[3] AS time,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN try_cast(f[4] AS INTEGER) END AS event_type, f[5] AS province
  FROM split
), parsed AS (
  SELECT *, nf >= 5 AND event_type IS NOT NULL AS valid FROM typed
), valid AS (SELECT * FROM parsed WHERE valid), names AS (
  SELECT aid, name AS activity_name FROM (
    SELECT *, row_number() OVER (PARTITION BY aid ORDER BY version DESC, updated_at DESC, name DESC NULLS LAST) AS r
    FROM activities) WHERE r = 1
)
SELECT v.kafka_partition, v.kafka_offset, v.uid, v.aid, n.activity_name, v.time, v.event_type, v.province
FROM valid v LEFT JOIN names n ON v.aid = n.aid
