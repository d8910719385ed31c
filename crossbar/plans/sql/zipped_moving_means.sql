-- Per name, the k-th 20-bar mean of bar_ticks paired with the k-th 50-bar mean.
WITH b AS (
  SELECT bar_id, name, tick, CAST(close AS DECIMAL(18,6)) AS c
  FROM bar_ticks WHERE close IS NOT NULL AND isfinite(close)
), w AS (
  SELECT bar_id, name, tick,
    SUM(c) OVER (PARTITION BY name ORDER BY tick, bar_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    SUM(c) OVER (PARTITION BY name ORDER BY tick, bar_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
    ROW_NUMBER() OVER (PARTITION BY name ORDER BY tick, bar_id) AS rn
  FROM b
), f AS (SELECT name, rn - 19 AS pos, bar_id, tick, CAST(s20 AS DOUBLE) / 20 AS ma_first FROM w WHERE rn >= 20),
s AS (SELECT name, rn - 49 AS pos, CAST(s50 AS DOUBLE) / 50 AS ma_second FROM w WHERE rn >= 50)
SELECT f.name, CAST(f.pos AS BIGINT) AS pos, f.bar_id, f.tick, f.ma_first, s.ma_second
FROM f JOIN s ON f.name IS NOT DISTINCT FROM s.name AND f.pos = s.pos
