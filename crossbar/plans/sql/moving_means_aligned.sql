-- Per-name 20- and 50-bar means of bar_ticks from the 50th bar on.
WITH b AS (
  SELECT bar_id, name, tick, CAST(close AS DECIMAL(18,6)) AS c
  FROM bar_ticks WHERE close IS NOT NULL AND isfinite(close)
), w AS (
  SELECT bar_id, name, tick,
    SUM(c) OVER (PARTITION BY name ORDER BY tick, bar_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    SUM(c) OVER (PARTITION BY name ORDER BY tick, bar_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
    ROW_NUMBER() OVER (PARTITION BY name ORDER BY tick, bar_id) AS rn
  FROM b
)
SELECT bar_id, name, tick, CAST(s20 AS DOUBLE) / 20 AS ma_20, CAST(s50 AS DOUBLE) / 50 AS ma_50 FROM w WHERE rn >= 50
