-- Producer retries: messages sharing partition, create time and payload.
WITH m AS (
  SELECT DISTINCT "partition", "timestamp", "offset", value FROM alert_messages WHERE topic = 'hazard.alerts'
)
SELECT "partition", "timestamp", MIN("offset") AS first_offset, CAST(COUNT(*) AS BIGINT) AS copies
FROM m GROUP BY "partition", "timestamp", value HAVING COUNT(*) >= 2
