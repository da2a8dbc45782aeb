-- The drifted aftershock_probability field where raw JSON holds it as a number.
SELECT sensor_id, event_ts, CAST(json_extract(raw_json, '$.aftershock_probability') AS DOUBLE) AS aftershock_probability
FROM silver_readings
WHERE json_valid(raw_json)
  AND json_type(raw_json) = 'OBJECT'
  AND json_type(raw_json, '$.aftershock_probability') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
