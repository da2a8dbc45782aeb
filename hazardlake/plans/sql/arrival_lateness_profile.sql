-- Arrival lateness per station against the watermark delay and future tolerance.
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
)
SELECT station_id,
       CAST(COUNT(event_ts) AS BIGINT) AS parsed_rows,
       CAST(COUNT(*) FILTER (WHERE epoch_us(kafka_timestamp) - epoch_us(event_ts) > 900000000) AS BIGINT) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE epoch_us(event_ts) - epoch_us(kafka_timestamp) > 600000000) AS BIGINT) AS ahead_rows,
       MAX(CAST(epoch_us(kafka_timestamp) - epoch_us(event_ts) AS DOUBLE) / 1000000) AS max_late_seconds
FROM flagged GROUP BY station_id
