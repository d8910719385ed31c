-- Per name, bars of bar_ticks paired 1-2, 3-4, ... in (tick, bar_id) order.
WITH r AS (
  SELECT bar_id, name, close, ROW_NUMBER() OVER (PARTITION BY name ORDER BY tick, bar_id) AS rn FROM bar_ticks
), f AS (SELECT * FROM r WHERE rn % 2 = 1), s AS (SELECT * FROM r WHERE rn % 2 = 0)
SELECT f.name, CAST((f.rn + 1) / 2 AS BIGINT) AS run, f.bar_id AS first_bar_id, s.bar_id AS second_bar_id,
  f.close AS first_close, s.close AS second_close,
  CASE WHEN f.close IS NULL OR s.close IS NULL THEN NULL
       WHEN isnan(f.close) OR isnan(s.close) THEN false ELSE f.close > s.close END AS first_greater
FROM f JOIN s ON f.name IS NOT DISTINCT FROM s.name AND s.rn = f.rn + 1
