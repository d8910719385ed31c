-- Per-name 20/50-bar crossover over daily_ohlc ordered by (date, row_id).
WITH b AS (
  SELECT row_id, name, date, CAST(close AS DECIMAL(18,6)) AS c
  FROM daily_ohlc WHERE close IS NOT NULL AND isfinite(close)
), w AS (
  SELECT row_id, name, date,
    SUM(c) OVER (PARTITION BY name ORDER BY date, row_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    SUM(c) OVER (PARTITION BY name ORDER BY date, row_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
    ROW_NUMBER() OVER (PARTITION BY name ORDER BY date, row_id) AS rn
  FROM b
)
SELECT row_id, name, date, CAST(s20 AS DOUBLE) / 20 AS ma_short, CAST(s50 AS DOUBLE) / 50 AS ma_long,
  s20 * 50 > s50 * 20 AS buy
FROM w WHERE rn >= 50
