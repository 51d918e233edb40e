-- Complete runs of 5 readings per device.
WITH n AS (
  SELECT *, (row_number() OVER (PARTITION BY device ORDER BY reading_id) - 1) // 5 AS window_no
  FROM readings WHERE reading IS NOT NULL
)
SELECT device, window_no, min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id, sum(reading)::BIGINT AS total
FROM n GROUP BY device, window_no HAVING count(*) = 5
