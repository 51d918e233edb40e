-- Alerts per device for each three readings of at least 100.
WITH n AS (
  SELECT *, (row_number() OVER (PARTITION BY device ORDER BY reading_id) - 1) // 3 AS k
  FROM readings WHERE reading >= 100
)
SELECT device, k + 1 AS alert_no, max(reading_id) AS last_reading_id, list(reading ORDER BY reading_id) AS readings
FROM n GROUP BY device, k HAVING count(*) = 3
