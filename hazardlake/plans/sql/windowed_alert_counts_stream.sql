-- Events and critical events per UTC hour and region.
SELECT (date_trunc('hour', event_ts AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('hour', event_ts AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       region,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE critical_flag = 1) AS BIGINT) AS critical_events
FROM silver_readings GROUP BY ALL
