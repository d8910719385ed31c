-- 20/50-bar crossover over all of bar_ticks as one series, ordered by (tick, bar_id).
WITH b AS (
  SELECT bar_id, tick, CAST(close AS DECIMAL(18,6)) AS c
  FROM bar_ticks WHERE close IS NOT NULL AND isfinite(close)
), w AS (
  SELECT bar_id, tick,
    SUM(c) OVER (ORDER BY tick, bar_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    SUM(c) OVER (ORDER BY tick, bar_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
    ROW_NUMBER() OVER (ORDER BY tick, bar_id) AS rn
  FROM b
)
SELECT bar_id, tick, CAST(s20 AS DOUBLE) / 20 AS ma_short, CAST(s50 AS DOUBLE) / 50 AS ma_long,
  s20 * 50 > s50 * 20 AS buy
FROM w WHERE rn >= 50
