-- Station dimension after daily insert-only loads: each station from its first date.
SELECT station_id, CASE WHEN station_id IN ('DS100', 'DS200') THEN 'Primary Station'
       WHEN station_id IN ('DS300', 'DS400') THEN 'Secondary Station' ELSE 'Remote Outpost' END AS station_type, CAST(CASE WHEN station_id IN ('DS100', 'DS200') THEN 10
            WHEN station_id IN ('DS300', 'DS400') THEN 25 ELSE 45 END AS INTEGER) AS response_time_mins, MIN(CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) AS first_date
FROM silver_readings GROUP BY station_id
