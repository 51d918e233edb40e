-- Every distinct record once.
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, kafka_ts, msg_key, msg_value
FROM activity_feed
