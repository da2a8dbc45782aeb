-- Events and mean threat per region type and threat band.
SELECT CASE region WHEN 'COASTAL' THEN 'Coastal Zone' WHEN 'HILLSIDE' THEN 'Elevated Terrain'
       WHEN 'FOREST' THEN 'Forested Area' WHEN 'URBAN' THEN 'Urban Center'
       WHEN 'RIVERBANK' THEN 'Flood Plain' ELSE 'Arid Zone' END AS region_type, threat_band,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(SUM(threat_index_int) AS DOUBLE) / COUNT(threat_index_int) AS avg_threat
FROM silver_readings GROUP BY ALL
