-- Night-time and overall critical readings per region type.
WITH g AS (
  SELECT CASE region WHEN 'COASTAL' THEN 'Coastal Zone' WHEN 'HILLSIDE' THEN 'Elevated Terrain'
       WHEN 'FOREST' THEN 'Forested Area' WHEN 'URBAN' THEN 'Urban Center'
       WHEN 'RIVERBANK' THEN 'Flood Plain' ELSE 'Arid Zone' END AS region_type,
         CAST(COUNT(*) AS BIGINT) AS events,
         CAST(COUNT(*) FILTER (WHERE night_flag = 1) AS BIGINT) AS night_events,
         CAST(COUNT(*) FILTER (WHERE critical_flag = 1) AS BIGINT) AS critical_events,
         CAST(COUNT(*) FILTER (WHERE night_flag = 1 AND critical_flag = 1) AS BIGINT) AS night_critical_events
  FROM silver_readings GROUP BY ALL
)
SELECT *, CASE WHEN night_events > 0 THEN CAST(night_critical_events AS DOUBLE) / night_events END
          AS night_critical_share
FROM g
