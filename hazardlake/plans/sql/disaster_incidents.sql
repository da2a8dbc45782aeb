-- Critical readings per region and disaster type, split where more than 60 minutes lie between two.
WITH critical AS (
  SELECT *, lag(event_ts) OVER (PARTITION BY region, disaster_type ORDER BY event_ts) AS before
  FROM silver_readings WHERE critical_flag = 1
),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR event_ts > before + INTERVAL 60 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY region, disaster_type ORDER BY event_ts) AS incident
  FROM critical
)
SELECT region, disaster_type, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS readings,
       count(DISTINCT station_id) AS stations, max(threat_index_int) AS max_threat,
       arg_min(event_ts, (-threat_index_int, event_ts)) AS peak_at,
       min(CASE WHEN station_id IN ('DS100', 'DS200') THEN 10 WHEN station_id IN ('DS300', 'DS400') THEN 25 ELSE 45 END)
         AS fastest_response_mins
FROM numbered GROUP BY region, disaster_type, incident
