-- Per-name mean close of the last 20 bars of bar_ticks, full windows only.
WITH b AS (
  SELECT bar_id, name, tick, CAST(close AS DECIMAL(18,6)) AS c
  FROM bar_ticks WHERE close IS NOT NULL AND isfinite(close)
), w AS (
  SELECT bar_id, name, tick,
    SUM(c) OVER (PARTITION BY name ORDER BY tick, bar_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s,
    ROW_NUMBER() OVER (PARTITION BY name ORDER BY tick, bar_id) AS rn
  FROM b
)
SELECT bar_id, name, tick, CAST(s AS DOUBLE) / 20 AS ma FROM w WHERE rn >= 20
