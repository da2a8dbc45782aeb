-- Fact rows with region type and risk.
SELECT *, CASE region WHEN 'COASTAL' THEN 'Coastal Zone' WHEN 'HILLSIDE' THEN 'Elevated Terrain'
       WHEN 'FOREST' THEN 'Forested Area' WHEN 'URBAN' THEN 'Urban Center'
       WHEN 'RIVERBANK' THEN 'Flood Plain' ELSE 'Arid Zone' END AS region_type, CASE WHEN region IN ('COASTAL', 'RIVERBANK') THEN 'HIGH'
       WHEN region IN ('HILLSIDE', 'FOREST') THEN 'MEDIUM' ELSE 'LOW' END AS disaster_risk
FROM (SELECT sensor_id, station_id, region, threat_index_int, alert_level, disaster_type, threat_band,
       critical_flag, night_flag, hour, event_ts, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date
FROM silver_readings)
