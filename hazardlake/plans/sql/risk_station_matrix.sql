-- Events and critical events per region risk and station type.
SELECT CASE WHEN region IN ('COASTAL', 'RIVERBANK') THEN 'HIGH'
       WHEN region IN ('HILLSIDE', 'FOREST') THEN 'MEDIUM' ELSE 'LOW' END AS disaster_risk,
       CASE WHEN station_id IN ('DS100', 'DS200') THEN 'Primary Station'
       WHEN station_id IN ('DS300', 'DS400') THEN 'Secondary Station' ELSE 'Remote Outpost' END AS station_type,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE critical_flag = 1) AS BIGINT) AS critical_events
FROM silver_readings
GROUP BY ALL
