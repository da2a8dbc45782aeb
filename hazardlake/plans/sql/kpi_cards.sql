-- Headline figures over all fact rows.
SELECT
  CAST(COUNT(*) AS BIGINT) AS events,
  SUM(CAST(threat_index_int AS DOUBLE)) AS sum_threat,
  CAST(SUM(threat_index_int) AS DOUBLE) / COUNT(threat_index_int) AS avg_threat,
  MAX(CAST(threat_index_int AS DOUBLE)) AS max_threat,
  CAST(SUM(alert_level) AS BIGINT) AS sum_alert_level,
  CAST(SUM(alert_level) AS DOUBLE) / COUNT(alert_level) AS avg_alert_level,
  CAST(MAX(alert_level) AS INTEGER) AS max_alert_level,
  CAST(COUNT(*) FILTER (WHERE critical_flag = 1) AS BIGINT) AS critical_events
FROM silver_readings
