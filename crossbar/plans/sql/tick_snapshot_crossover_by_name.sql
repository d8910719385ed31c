-- Per name, at every tick T with a bar of that name in (T-20, T]: means over (T-20, T] and (T-50, T].
WITH b AS (SELECT name, tick, CAST(close AS DECIMAL(18,6)) AS c FROM bar_ticks WHERE close IS NOT NULL AND isfinite(close)),
t AS (SELECT DISTINCT b.name, b.tick + k.range AS t FROM b, range(20) k),
s AS (
  SELECT t.name, t.t,
    SUM(CASE WHEN b.tick > t.t - 20 THEN b.c END) AS s20, COUNT(CASE WHEN b.tick > t.t - 20 THEN 1 END) AS n20,
    SUM(b.c) AS s50, COUNT(*) AS n50
  FROM t JOIN b ON b.name IS NOT DISTINCT FROM t.name AND b.tick > t.t - 50 AND b.tick <= t.t GROUP BY t.name, t.t
)
SELECT name, t AS tick, CAST(s20 AS DOUBLE) / n20 AS ma_short, CAST(s50 AS DOUBLE) / n50 AS ma_long, s20 * n50 > s50 * n20 AS buy FROM s
