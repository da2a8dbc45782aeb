-- Daily load per station and its share of the day's readings.
WITH g AS (
  SELECT station_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date,
         CAST(COUNT(*) AS BIGINT) AS events,
         CAST(COUNT(*) FILTER (WHERE critical_flag = 1) AS BIGINT) AS critical_events
  FROM silver_readings GROUP BY ALL
)
SELECT station_id, date, events, critical_events,
       CAST(events AS DOUBLE) / SUM(events) OVER (PARTITION BY date) AS day_share
FROM g
