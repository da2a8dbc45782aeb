-- Fact rows with station type and response time.
SELECT *, CASE WHEN station_id IN ('DS100', 'DS200') THEN 'Primary Station'
       WHEN station_id IN ('DS300', 'DS400') THEN 'Secondary Station' ELSE 'Remote Outpost' END AS station_type, CAST(CASE WHEN station_id IN ('DS100', 'DS200') THEN 10
            WHEN station_id IN ('DS300', 'DS400') THEN 25 ELSE 45 END AS INTEGER) AS response_time_mins
FROM (SELECT sensor_id, station_id, region, threat_index_int, alert_level, disaster_type, threat_band,
       critical_flag, night_flag, hour, event_ts, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date
FROM silver_readings)
