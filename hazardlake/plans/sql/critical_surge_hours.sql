-- Hours with more critical readings than each of the 168 hours before, from a full grid of regions and hours.
WITH bounds AS (
  SELECT time_bucket(INTERVAL 1 HOUR, min(event_ts)) AS first_hour, time_bucket(INTERVAL 1 HOUR, max(event_ts)) AS last_hour
  FROM silver_readings
),
hours AS (SELECT unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour_start FROM bounds),
counted AS (
  SELECT region, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start, count(*) AS n
  FROM silver_readings WHERE critical_flag = 1 GROUP BY ALL
),
grid AS (
  SELECT r.region, h.hour_start, coalesce(c.n, 0) AS critical_events
  FROM (SELECT DISTINCT region FROM silver_readings) r CROSS JOIN hours h
  LEFT JOIN counted c ON c.region IS NOT DISTINCT FROM r.region AND c.hour_start = h.hour_start
),
compared AS (
  SELECT *, count(*) OVER w AS hours_before, max(critical_events) OVER w AS previous_peak, avg(critical_events) OVER w AS usual_level
  FROM grid WINDOW w AS (PARTITION BY region ORDER BY hour_start ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
)
SELECT region, hour_start, critical_events, previous_peak, usual_level
FROM compared WHERE hours_before = 168 AND critical_events > previous_peak
