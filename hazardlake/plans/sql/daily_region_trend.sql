-- Daily events, critical events and mean threat per region.
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date, region,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE critical_flag = 1) AS BIGINT) AS critical_events,
       CAST(SUM(threat_index_int) AS DOUBLE) / COUNT(threat_index_int) AS avg_threat
FROM silver_readings
GROUP BY ALL
