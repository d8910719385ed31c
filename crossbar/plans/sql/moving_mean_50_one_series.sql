-- Mean close of the last 50 bars of bar_ticks as one series, full windows only.
WITH b AS (
  SELECT bar_id, tick, CAST(close AS DECIMAL(18,6)) AS c
  FROM bar_ticks WHERE close IS NOT NULL AND isfinite(close)
), w AS (
  SELECT bar_id, tick,
    SUM(c) OVER (ORDER BY tick, bar_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s,
    ROW_NUMBER() OVER (ORDER BY tick, bar_id) AS rn
  FROM b
)
SELECT bar_id, tick, CAST(s AS DOUBLE) / 50 AS ma FROM w WHERE rn >= 50
