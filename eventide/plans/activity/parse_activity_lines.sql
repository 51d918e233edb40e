-- Distinct records typed; fields null when malformed.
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
), valid AS (SELECT * FROM parsed WHERE valid)
SELECT kafka_partition, kafka_offset, kafka_ts, valid,
  CASE WHEN valid THEN uid END AS uid, CASE WHEN valid THEN aid END AS aid, CASE WHEN valid THEN time END AS time,
  CASE WHEN valid THEN event_type END AS event_type, CASE WHEN valid THEN province END AS province
FROM parsed
