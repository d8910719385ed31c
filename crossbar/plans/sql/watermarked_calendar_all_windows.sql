-- Calendar crossover of daily_ohlc replayed one batch per trigger with one second of
-- lateness, update mode upserted into a table: a row of trigger k is ignored for the window
-- ending at E when E <= M(k-2) - 1 (M(k) the latest valid date of triggers 0..k); every
-- window that keeps a row ends in the table, open or closed.
WITH t AS (SELECT batch, DENSE_RANK() OVER (ORDER BY batch) - 1 AS k FROM (SELECT DISTINCT batch FROM daily_ohlc)),
v AS (
  SELECT d.name, d.date, CAST(d.close AS DECIMAL(18,6)) AS c, t.k
  FROM daily_ohlc d JOIN t USING (batch) WHERE d.close IS NOT NULL AND isfinite(d.close)
),
mk AS (SELECT t.k, MAX(v.date) AS mx FROM t LEFT JOIN v USING (k) GROUP BY t.k),
m AS (SELECT k, MAX(mx) OVER (ORDER BY k ROWS UNBOUNDED PRECEDING) AS M FROM mk),
th AS (SELECT a.k, b.M - 1 AS lim FROM m a LEFT JOIN m b ON b.k = a.k - 2),
e AS (SELECT v.*, (v.date // 86400) + r.range + 1 AS d FROM v, range(50) r),
kept AS (SELECT e.* FROM e JOIN th USING (k) WHERE th.lim IS NULL OR e.d * 86400 > th.lim),
w AS (
  SELECT name, d, SUM(c) AS sl, COUNT(*) AS nl,
    SUM(CASE WHEN date > d * 86400 - 21 * 86400 THEN c END) AS ss,
    COUNT(CASE WHEN date > d * 86400 - 21 * 86400 THEN 1 END) AS ns
  FROM kept GROUP BY name, d
)
SELECT name, CAST(to_timestamp(d * 86400) AT TIME ZONE 'UTC' AS DATE) AS result_date,
  CASE WHEN ns > 0 THEN CAST(ss AS DOUBLE) / ns END AS ma_short, CAST(sl AS DOUBLE) / nl AS ma_long,
  CASE WHEN ns > 0 THEN ss * nl > sl * ns END AS buy
FROM w
