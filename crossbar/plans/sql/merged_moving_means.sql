-- Per name, the 20-bar (branch 0) and 50-bar (branch 1) moving means of bar_ticks.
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
SELECT name, bar_id, tick, 0 AS branch, CAST(s20 AS DOUBLE) / 20 AS ma FROM w WHERE rn >= 20
UNION ALL
SELECT name, bar_id, tick, 1 AS branch, CAST(s50 AS DOUBLE) / 50 AS ma FROM w WHERE rn >= 50
ORDER BY name NULLS FIRST, tick, bar_id, branch
