-- Readings whose alert level is missing or disagrees with the threat scale.
WITH e AS (
  SELECT sensor_id, event_ts, station_id, threat_index_int, alert_level,
         CAST(CASE WHEN threat_index_int BETWEEN 0 AND 20 THEN 1 WHEN threat_index_int BETWEEN 21 AND 40 THEN 2
                   WHEN threat_index_int BETWEEN 41 AND 60 THEN 3 WHEN threat_index_int BETWEEN 61 AND 80 THEN 4
                   WHEN threat_index_int BETWEEN 81 AND 100 THEN 5 END AS INTEGER) AS expected_level
  FROM silver_readings
)
SELECT * FROM e WHERE alert_level IS NULL OR alert_level IS DISTINCT FROM expected_level
