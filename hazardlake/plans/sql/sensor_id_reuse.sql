-- Sensor ids held by more than one silver reading.
SELECT sensor_id, CAST(COUNT(*) AS BIGINT) AS readings, MIN(event_ts) AS first_ts, MAX(event_ts) AS last_ts,
       CAST(COUNT(DISTINCT station_id) AS BIGINT) AS stations
FROM silver_readings GROUP BY sensor_id HAVING COUNT(*) > 1
