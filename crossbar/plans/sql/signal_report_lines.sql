-- Report line per per-name row crossover signal of bar_ticks.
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
SELECT bar_id,
  'Date: ' || CAST(tick AS VARCHAR) || ', Name: ' || COALESCE(name, 'null') || ', Buy: ' ||
  CASE WHEN s20 * 50 > s50 * 20 THEN 'true' ELSE 'false' END AS report
FROM w WHERE rn >= 50
