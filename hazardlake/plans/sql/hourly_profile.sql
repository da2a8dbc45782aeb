-- Volume, critical volume and mean threat per UTC hour.
SELECT hour,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE critical_flag = 1) AS BIGINT) AS critical_events,
       CAST(SUM(threat_index_int) AS DOUBLE) / COUNT(threat_index_int) AS avg_threat,
       CAST(CASE WHEN hour >= 22 OR hour <= 5 THEN 1 ELSE 0 END AS INTEGER) AS night_flag
FROM silver_readings
GROUP BY hour
