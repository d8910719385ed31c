-- Tick snapshot crossover of bar_ticks replayed one batch per trigger with one tick of
-- lateness, append mode: a row of trigger k is ignored for tick T when T + 1 <= M(k-2) - 1
-- (M(k) the latest valid tick of triggers 0..k); only ticks with T + 1 <= M(last) - 1 whose
-- short window keeps a row are emitted.
WITH t AS (SELECT batch, DENSE_RANK() OVER (ORDER BY batch) - 1 AS k FROM (SELECT DISTINCT batch FROM bar_ticks)),
v AS (
  SELECT b.tick, CAST(b.close AS DECIMAL(18,6)) AS c, t.k
  FROM bar_ticks b JOIN t USING (batch) WHERE b.close IS NOT NULL AND isfinite(b.close)
),
mk AS (SELECT t.k, MAX(v.tick) AS mx FROM t LEFT JOIN v USING (k) GROUP BY t.k),
m AS (SELECT k, MAX(mx) OVER (ORDER BY k ROWS UNBOUNDED PRECEDING) AS M FROM mk),
th AS (SELECT a.k, b.M - 1 AS lim FROM m a LEFT JOIN m b ON b.k = a.k - 2),
e AS (SELECT v.*, v.tick + r.range AS tt, r.range < 20 AS short FROM v, range(50) r),
kept AS (SELECT e.* FROM e JOIN th USING (k) WHERE th.lim IS NULL OR e.tt + 1 > th.lim),
w AS (
  SELECT tt, SUM(c) AS sl, COUNT(*) AS nl, SUM(CASE WHEN short THEN c END) AS ss, COUNT(CASE WHEN short THEN 1 END) AS ns
  FROM kept GROUP BY tt
)
SELECT tt AS tick, CAST(ss AS DOUBLE) / ns AS ma_short, CAST(sl AS DOUBLE) / nl AS ma_long, ss * nl > sl * ns AS buy
FROM w WHERE ns > 0 AND tt + 1 <= (SELECT MAX(M) FROM m) - 1
