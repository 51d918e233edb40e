-- Running count per whole value in broker order, guard values left out.
WITH recs AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM activity_feed)
SELECT kafka_partition, kafka_offset,
  count(*) OVER (PARTITION BY msg_value ORDER BY kafka_ts, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING) AS running_count
FROM recs WHERE msg_value IS NOT NULL AND NOT starts_with(msg_value, 'stop')
