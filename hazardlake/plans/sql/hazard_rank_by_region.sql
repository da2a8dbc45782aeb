-- Dense rank of hazards within each region by critical readings.
WITH g AS (
  SELECT region, disaster_type, CAST(COUNT(*) FILTER (WHERE critical_flag = 1) AS BIGINT) AS critical_events
  FROM silver_readings GROUP BY ALL
)
SELECT region, disaster_type, critical_events,
       CAST(dense_rank() OVER (PARTITION BY region ORDER BY critical_events DESC) AS INTEGER) AS hazard_rank
FROM g
