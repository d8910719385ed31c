-- Per-name 20/50-bar crossover of bar_ticks as a stream delivers it by batch: rows with a
-- finite close, less those delivered after a later-ticked row of the same name, in
-- (batch, tick, bar_id) order.
WITH v AS (
  SELECT bar_id, name, tick, batch, CAST(close AS DECIMAL(18,6)) AS c
  FROM bar_ticks WHERE close IS NOT NULL AND isfinite(close)
), m AS (
  SELECT name, batch, MAX(tick) AS mx FROM v GROUP BY name, batch
), hw AS (
  SELECT name, batch, MAX(mx) OVER (PARTITION BY name ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM m
), k AS (
  SELECT v.* FROM v JOIN hw ON hw.name IS NOT DISTINCT FROM v.name AND hw.batch = v.batch
  WHERE hw.mark IS NULL OR v.tick >= hw.mark
), w AS (
  SELECT bar_id, name, tick,
    SUM(c) OVER (PARTITION BY name ORDER BY batch, tick, bar_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    SUM(c) OVER (PARTITION BY name ORDER BY batch, tick, bar_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
    ROW_NUMBER() OVER (PARTITION BY name ORDER BY batch, tick, bar_id) AS rn
  FROM k
)
SELECT bar_id, name, tick, CAST(s20 AS DOUBLE) / 20 AS ma_short, CAST(s50 AS DOUBLE) / 50 AS ma_long,
  s20 * 50 > s50 * 20 AS buy
FROM w WHERE rn >= 50
