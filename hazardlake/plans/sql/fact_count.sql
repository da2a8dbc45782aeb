-- Fact rows, one per silver row.
SELECT CAST(COUNT(*) AS BIGINT) AS fact_rows FROM silver_readings
