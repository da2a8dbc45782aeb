-- Rejected bronze rows that report a severe or catastrophic event and have no valid row of the same reading.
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
judged AS (SELECT *, dq_flag = 'OK' AND threat_valid = 1 AND time_valid = 1 AS passes FROM flagged)
SELECT DISTINCT ON (kafka_timestamp, raw_json)
       kafka_timestamp, raw_json, sensor_id, event_ts, station_id, region, disaster_type,
       CASE WHEN threat_valid = 1 THEN CASE WHEN threat_index_int <= 80 THEN 'SEVERE' ELSE 'CATASTROPHIC' END
            WHEN alert_level = 4 THEN 'SEVERE' ELSE 'CATASTROPHIC' END AS threat_band,
       CAST(CASE WHEN station_id IN ('DS100', 'DS200') THEN 10 WHEN station_id IN ('DS300', 'DS400') THEN 25 ELSE 45 END AS INTEGER)
         AS response_time_mins,
       dq_flag, threat_valid, time_valid
FROM judged j
WHERE NOT coalesce(passes, false)
  AND ((threat_valid = 1 AND threat_index_int >= 61) OR (threat_valid = 0 AND alert_level IN (4, 5)))
  AND NOT EXISTS (SELECT 1 FROM judged v WHERE v.passes AND v.sensor_id = j.sensor_id AND v.event_ts = j.event_ts)
