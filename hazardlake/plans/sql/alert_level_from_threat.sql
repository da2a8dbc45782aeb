-- Alert level 1-5 from the threat on the producer's scale.
SELECT sensor_id, threat_index,
       CAST(CASE WHEN threat_index IS NULL THEN NULL WHEN threat_index <= 20 THEN 1 WHEN threat_index <= 40 THEN 2
                 WHEN threat_index <= 60 THEN 3 WHEN threat_index <= 80 THEN 4 ELSE 5 END AS INTEGER) AS alert_level
FROM sensor_readings
