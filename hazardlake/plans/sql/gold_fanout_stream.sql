-- Fact rows appended by the streaming gold layer.
SELECT sensor_id, station_id, region, threat_index_int, alert_level, disaster_type, threat_band,
       critical_flag, night_flag, hour, event_ts, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date
FROM silver_readings
