-- Top-level JSON keys beyond the seven expected ones.
WITH k AS (
  SELECT unnest(list_distinct(json_keys(raw_json))) AS field, kafka_timestamp
  FROM bronze_readings
  WHERE json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
)
SELECT field, CAST(COUNT(*) AS BIGINT) AS row_count, MIN(kafka_timestamp) AS first_seen
FROM k
WHERE field NOT IN ('sensor_id', 'station_id', 'region', 'threat_index', 'alert_level', 'disaster_type', 'event_time')
GROUP BY field
