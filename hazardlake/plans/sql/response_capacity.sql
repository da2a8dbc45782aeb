-- Responses running at once at each station, counted anew at every instant at which one starts.
WITH responses AS (
  SELECT station_id, event_ts AS starts,
         event_ts + to_minutes(CASE WHEN station_id IN ('DS100', 'DS200') THEN 10 WHEN station_id IN ('DS300', 'DS400') THEN 25 ELSE 45 END) AS ends
  FROM silver_readings WHERE critical_flag = 1
),
at_once AS (
  SELECT a.station_id, a.starts, count(*) AS running
  FROM (SELECT DISTINCT station_id, starts FROM responses) a
  JOIN responses b ON b.station_id IS NOT DISTINCT FROM a.station_id AND b.starts <= a.starts AND a.starts < b.ends
  GROUP BY ALL
),
peaks AS (SELECT station_id, max(running) AS peak_responses, arg_min(starts, (-running, starts)) AS peak_at FROM at_once GROUP BY station_id),
-- A response adds the time by which it outlasts all that started before it.
added AS (
  SELECT station_id, starts, ends,
         max(ends) OVER (PARTITION BY station_id ORDER BY starts, ends ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
  FROM responses
),
busy AS (
  SELECT station_id, count(*) AS responses,
         sum(greatest(epoch_us(ends) - greatest(epoch_us(starts), coalesce(epoch_us(busy_until), 0)), 0)) / 3600000000.0 AS busy_hours
  FROM added GROUP BY station_id
)
SELECT b.station_id, b.responses, p.peak_responses, p.peak_at, b.busy_hours
FROM busy b JOIN peaks p ON b.station_id IS NOT DISTINCT FROM p.station_id
