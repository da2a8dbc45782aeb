-- Events, mean and peak threat, critical events per region and hazard.
SELECT region, disaster_type,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(SUM(threat_index_int) AS DOUBLE) / COUNT(threat_index_int) AS avg_threat,
       MAX(CAST(threat_index_int AS DOUBLE)) AS max_threat,
       CAST(COUNT(*) FILTER (WHERE critical_flag = 1) AS BIGINT) AS critical_events
FROM silver_readings GROUP BY ALL
