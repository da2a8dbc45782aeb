-- Readings at the highest threat of their region and day, ties kept.
WITH d AS (
  SELECT region, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date, threat_index_int, sensor_id, event_ts FROM silver_readings
), m AS (
  SELECT *, MAX(threat_index_int) OVER (PARTITION BY region, date) AS max_threat FROM d
)
SELECT region, date, CAST(max_threat AS INTEGER) AS max_threat, sensor_id, event_ts
FROM m WHERE threat_index_int = max_threat
