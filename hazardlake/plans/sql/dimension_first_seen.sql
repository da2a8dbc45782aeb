-- First and last appearance and readings of each station and region value.
SELECT 'station_id' AS dimension, station_id AS value, CAST(COUNT(*) AS BIGINT) AS readings,
       MIN(event_ts) AS first_ts, MAX(event_ts) AS last_ts
FROM silver_readings GROUP BY station_id
UNION ALL
SELECT 'region', region, CAST(COUNT(*) AS BIGINT), MIN(event_ts), MAX(event_ts)
FROM silver_readings GROUP BY region
