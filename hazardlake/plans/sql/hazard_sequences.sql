-- Pairs of critical readings of two disaster types in a region, at most six hours apart.
WITH critical AS (
  SELECT region, disaster_type, event_ts FROM silver_readings
  WHERE critical_flag = 1 AND region IS NOT NULL AND disaster_type IS NOT NULL
),
types AS (SELECT DISTINCT region, disaster_type FROM critical),
pairs AS (
  SELECT a.region, a.disaster_type AS first_type, b.disaster_type AS next_type
  FROM types a JOIN types b ON a.region = b.region AND a.disaster_type <> b.disaster_type
),
follows AS (
  SELECT a.region, a.disaster_type AS first_type, b.disaster_type AS next_type, count(*) AS n
  FROM critical a JOIN critical b ON a.region = b.region AND a.disaster_type <> b.disaster_type
   AND b.event_ts > a.event_ts AND b.event_ts <= a.event_ts + INTERVAL 6 HOUR
  GROUP BY ALL
)
SELECT p.region, p.first_type, p.next_type, coalesce(f.n, 0) AS follow_ups, coalesce(l.n, 0) AS lead_ups,
       coalesce(f.n, 0) / nullif(coalesce(f.n, 0) + coalesce(l.n, 0), 0) AS follow_share
FROM pairs p
LEFT JOIN follows f ON (f.region, f.first_type, f.next_type) = (p.region, p.first_type, p.next_type)
LEFT JOIN follows l ON (l.region, l.first_type, l.next_type) = (p.region, p.next_type, p.first_type)
