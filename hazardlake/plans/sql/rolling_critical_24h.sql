-- Critical readings of the same station in the 24 hours up to each critical reading.
SELECT sensor_id, event_ts, station_id,
       CAST(COUNT(*) OVER (PARTITION BY station_id ORDER BY epoch_us(event_ts)
                           RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS BIGINT) AS critical_24h
FROM silver_readings
WHERE critical_flag = 1
