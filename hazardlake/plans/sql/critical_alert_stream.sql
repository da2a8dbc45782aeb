-- The live feed of critical readings, once all input is processed.
SELECT sensor_id, event_ts, station_id, region, threat_index_int, threat_band,
       CASE WHEN station_id IN ('DS100', 'DS200') THEN 'Primary Station'
       WHEN station_id IN ('DS300', 'DS400') THEN 'Secondary Station' ELSE 'Remote Outpost' END AS station_type,
       CAST(CASE WHEN station_id IN ('DS100', 'DS200') THEN 10
            WHEN station_id IN ('DS300', 'DS400') THEN 25 ELSE 45 END AS INTEGER) AS response_time_mins,
       CASE region WHEN 'COASTAL' THEN 'Coastal Zone' WHEN 'HILLSIDE' THEN 'Elevated Terrain'
       WHEN 'FOREST' THEN 'Forested Area' WHEN 'URBAN' THEN 'Urban Center'
       WHEN 'RIVERBANK' THEN 'Flood Plain' ELSE 'Arid Zone' END AS region_type,
       CASE WHEN region IN ('COASTAL', 'RIVERBANK') THEN 'HIGH'
       WHEN region IN ('HILLSIDE', 'FOREST') THEN 'MEDIUM' ELSE 'LOW' END AS disaster_risk
FROM silver_readings
WHERE critical_flag = 1
