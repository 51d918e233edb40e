-- Running sum of readings per device.
SELECT reading_id, device, reading,
       sum(reading) OVER (PARTITION BY device ORDER BY reading_id ROWS UNBOUNDED PRECEDING)::BIGINT AS running_sum
FROM readings WHERE reading IS NOT NULL
