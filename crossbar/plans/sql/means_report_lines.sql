-- Report line with both means (half up to six places) per one-series crossover row.
WITH b AS (
  SELECT bar_id, tick, CAST(CAST(close AS DECIMAL(18,6)) * 1000000 AS BIGINT) AS u
  FROM bar_ticks WHERE close IS NOT NULL AND isfinite(close)
), w AS (
  SELECT bar_id, tick,
    SUM(u) OVER (ORDER BY tick, bar_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    SUM(u) OVER (ORDER BY tick, bar_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
    ROW_NUMBER() OVER (ORDER BY tick, bar_id) AS rn
  FROM b
), r AS (
  SELECT bar_id, tick, (2 * s20 + 20) // 40 AS q20, (2 * s50 + 50) // 100 AS q50 FROM w WHERE rn >= 50
), t AS (
  SELECT bar_id, tick,
    CAST(q20 // 1000000 AS VARCHAR) || '.' || COALESCE(NULLIF(rtrim(lpad(CAST(q20 % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0') AS m20,
    CAST(q50 // 1000000 AS VARCHAR) || '.' || COALESCE(NULLIF(rtrim(lpad(CAST(q50 % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0') AS m50
  FROM r
)
SELECT bar_id, 'date: ' || CAST(tick AS VARCHAR) || ' short_average: ' || m20 || ' long average: ' || m50 AS report FROM t
