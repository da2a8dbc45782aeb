-- Fact rows dated 2026-01-10 to 2026-01-12.
SELECT * FROM (SELECT sensor_id, station_id, region, threat_index_int, alert_level, disaster_type, threat_band,
       critical_flag, night_flag, hour, event_ts, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date
FROM silver_readings) WHERE date BETWEEN DATE '2026-01-10' AND DATE '2026-01-12'
