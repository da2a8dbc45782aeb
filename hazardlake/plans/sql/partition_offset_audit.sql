-- Offsets, gaps and repeats per topic partition.
WITH m AS (
  SELECT topic, "partition", "offset", COUNT(*) AS rows_at FROM alert_messages GROUP BY ALL
)
SELECT topic, "partition",
       CAST(SUM(rows_at) AS BIGINT) AS captured_rows,
       CAST(COUNT(*) AS BIGINT) AS messages,
       MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       CAST(MAX("offset") - MIN("offset") + 1 - COUNT(*) AS BIGINT) AS missing_offsets,
       CAST(SUM(rows_at) - COUNT(*) AS BIGINT) AS repeated_rows
FROM m GROUP BY topic, "partition"
