-- Station, region and disaster-type values outside the known lists.
SELECT 'station_id' AS dimension, station_id AS value, CAST(COUNT(*) AS BIGINT) AS row_count
FROM silver_readings
WHERE station_id IS NULL OR station_id NOT IN ('DS100', 'DS200', 'DS300', 'DS400', 'DS500')
GROUP BY station_id
UNION ALL
SELECT 'region', region, CAST(COUNT(*) AS BIGINT)
FROM silver_readings
WHERE region IS NULL OR region NOT IN ('COASTAL', 'HILLSIDE', 'FOREST', 'URBAN', 'RIVERBANK', 'DESERT')
GROUP BY region
UNION ALL
SELECT 'disaster_type', disaster_type, CAST(COUNT(*) AS BIGINT)
FROM silver_readings
WHERE disaster_type IS NULL
   OR disaster_type NOT IN ('EARTHQUAKE', 'FLOOD', 'WILDFIRE', 'TSUNAMI', 'LANDSLIDE', 'CYCLONE', 'VOLCANO')
GROUP BY disaster_type
