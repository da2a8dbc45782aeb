-- The BI fact view.
SELECT sensor_id, station_id, region, CAST(threat_index_int AS DOUBLE) AS threat_index, alert_level, disaster_type,
       threat_band, critical_flag, night_flag, event_ts AS event_time, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, hour AS event_hour
FROM silver_readings
