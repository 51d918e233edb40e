-- Offsets per bus partition.
SELECT topic, kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
  count(DISTINCT kafka_offset) AS records, count(*) - count(DISTINCT kafka_offset) AS copies,
  max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing,
  min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
FROM activity_feed GROUP BY topic, kafka_partition
