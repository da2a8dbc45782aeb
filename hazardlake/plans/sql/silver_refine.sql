-- Valid, unique, enriched readings from bronze.
WITH annotated AS (
  SELECT
    raw_json, kafka_timestamp, sensor_id, station_id, region, threat_index, alert_level, disaster_type, event_time,
    CASE WHEN sensor_id IS NULL THEN 'MISSING_SENSOR'
         WHEN event_time IS NULL THEN 'MISSING_TIME'
         WHEN contains(raw_json, 'CORRUPTED') THEN 'CORRUPT_JSON'
         ELSE 'OK' END AS dq_flag,
    CASE WHEN regexp_full_match(threat_index, '\s*([+-]?\d+)(\.\d*)?\s*')
         THEN TRY_CAST(regexp_extract(threat_index, '^\s*([+-]?\d+)', 1) AS INTEGER) END AS threat_index_int,
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time
                            ELSE event_time || 'Z' END AS TIMESTAMPTZ) END AS event_ts
  FROM bronze_readings
),
flagged AS (
  SELECT *,
    CAST(CASE WHEN threat_index_int BETWEEN 0 AND 100 THEN 1 ELSE 0 END AS INTEGER) AS threat_valid,
    CAST(CASE WHEN event_ts <= kafka_timestamp + INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS INTEGER) AS time_valid
  FROM annotated
),
kept AS (
  SELECT * FROM flagged
  WHERE dq_flag = 'OK' AND threat_valid = 1 AND time_valid = 1
  QUALIFY row_number() OVER (
    PARTITION BY sensor_id, event_ts
    ORDER BY kafka_timestamp NULLS FIRST, raw_json NULLS FIRST, station_id NULLS FIRST, region NULLS FIRST,
             threat_index NULLS FIRST, alert_level NULLS FIRST, disaster_type NULLS FIRST, event_time NULLS FIRST) = 1
)
SELECT raw_json, kafka_timestamp, sensor_id, station_id, region, threat_index, alert_level, disaster_type, event_time,
       dq_flag, threat_index_int, event_ts, threat_valid, time_valid,
       CAST(hour(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CASE WHEN threat_index_int <= 20 THEN 'LOW' WHEN threat_index_int <= 40 THEN 'MODERATE'
            WHEN threat_index_int <= 60 THEN 'HIGH' WHEN threat_index_int <= 80 THEN 'SEVERE'
            ELSE 'CATASTROPHIC' END AS threat_band,
       CAST(CASE WHEN threat_index_int >= 61 THEN 1 ELSE 0 END AS INTEGER) AS critical_flag,
       CAST(CASE WHEN hour(event_ts AT TIME ZONE 'UTC') >= 22 OR hour(event_ts AT TIME ZONE 'UTC') <= 5
                 THEN 1 ELSE 0 END AS INTEGER) AS night_flag
FROM kept
