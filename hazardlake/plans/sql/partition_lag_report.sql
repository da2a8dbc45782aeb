-- Broker-time steps between consecutive offsets per topic partition.
WITH m AS (
  SELECT topic, "partition", "offset", MIN("timestamp") AS ts FROM alert_messages GROUP BY ALL
), paired AS (
  SELECT a.topic, a."partition", epoch_us(b.ts) - epoch_us(a.ts) AS step
  FROM m a LEFT JOIN m b
    ON a.topic = b.topic AND a."partition" = b."partition" AND b."offset" = a."offset" + 1
)
SELECT topic, "partition",
       CAST(COUNT(*) AS BIGINT) AS messages,
       CAST(COUNT(step) AS BIGINT) AS steps,
       CAST(MAX(step) AS DOUBLE) / 1000000.0 AS max_step_seconds,
       CAST(COUNT(*) FILTER (WHERE step > 300000000) AS BIGINT) AS stalls,
       CAST(COUNT(*) FILTER (WHERE step < 0) AS BIGINT) AS backward_steps
FROM paired GROUP BY topic, "partition"
