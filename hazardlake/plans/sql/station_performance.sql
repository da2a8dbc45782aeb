-- Events, share and mean response time per station type.
WITH g AS (
  SELECT CASE WHEN station_id IN ('DS100', 'DS200') THEN 'Primary Station'
       WHEN station_id IN ('DS300', 'DS400') THEN 'Secondary Station' ELSE 'Remote Outpost' END AS station_type,
         CAST(COUNT(*) AS BIGINT) AS events,
         CAST(SUM(CAST(CASE WHEN station_id IN ('DS100', 'DS200') THEN 10
            WHEN station_id IN ('DS300', 'DS400') THEN 25 ELSE 45 END AS INTEGER)) AS DOUBLE) / COUNT(*) AS avg_response_mins
  FROM silver_readings GROUP BY ALL
)
SELECT station_type, events, CAST(events AS DOUBLE) / SUM(events) OVER () AS event_share, avg_response_mins FROM g
