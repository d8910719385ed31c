-- Number of tick snapshot crossover rows of bar_ticks and how many are buys.
WITH b AS (SELECT tick, CAST(close AS DECIMAL(18,6)) AS c FROM bar_ticks WHERE close IS NOT NULL AND isfinite(close)),
t AS (SELECT DISTINCT b.tick + k.range AS t FROM b, range(20) k),
s AS (
  SELECT t.t,
    SUM(CASE WHEN b.tick > t.t - 20 THEN b.c END) AS s20, COUNT(CASE WHEN b.tick > t.t - 20 THEN 1 END) AS n20,
    SUM(b.c) AS s50, COUNT(*) AS n50
  FROM t JOIN b ON b.tick > t.t - 50 AND b.tick <= t.t GROUP BY t.t
)
SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE s20 * n50 > s50 * n20) AS buys FROM s
