-- Complete runs of 5 readings over all devices.
WITH n AS (
  SELECT *, (row_number() OVER (ORDER BY reading_id) - 1) // 5 AS window_no FROM readings WHERE reading IS NOT NULL
)
SELECT window_no, min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id, sum(reading)::BIGINT AS total
FROM n GROUP BY window_no HAVING count(*) = 5
