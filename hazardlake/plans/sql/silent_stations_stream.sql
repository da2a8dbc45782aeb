WITH signs AS (
    SELECT station_id, kafka_timestamp AS last_seen,
        lead(kafka_timestamp) OVER (PARTITION BY station_id ORDER BY kafka_timestamp) AS next_seen
    FROM bronze_readings WHERE station_id IS NOT NULL
), newest AS (SELECT max(last_seen) AS t FROM signs)
SELECT station_id, 'SILENT' AS status, last_seen + INTERVAL 60 MINUTE AS changed_at, last_seen
FROM signs, newest
WHERE next_seen > last_seen + INTERVAL 60 MINUTE
    OR (next_seen IS NULL AND last_seen + INTERVAL 60 MINUTE <= newest.t - INTERVAL 15 MINUTE)
UNION ALL
SELECT station_id, 'BACK', next_seen, last_seen FROM signs WHERE next_seen > last_seen + INTERVAL 60 MINUTE
