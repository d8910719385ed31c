-- Per name, the mean close of each 50-bar window of bar_ticks ending at bar 50, 60, 70, ...
WITH b AS (
  SELECT bar_id, name, tick, close FROM bar_ticks WHERE close IS NOT NULL AND isfinite(close)
), w AS (
  SELECT bar_id, name, tick,
    AVG(close) OVER (PARTITION BY name ORDER BY tick, bar_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS value,
    ROW_NUMBER() OVER (PARTITION BY name ORDER BY tick, bar_id) AS rn
  FROM b
)
SELECT name, bar_id, tick, value FROM w WHERE rn >= 50 AND (rn - 50) % 10 = 0
