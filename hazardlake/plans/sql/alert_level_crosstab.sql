-- Reported alert level against threat band.
SELECT alert_level, threat_band, CAST(COUNT(*) AS BIGINT) AS row_count
FROM silver_readings GROUP BY ALL
