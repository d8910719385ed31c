-- Per name and day T with a bar of daily_ohlc on days (T-20, T]: means over days
-- (T-20, T] and (T-50, T], the bar's day being floor(date / 86400).
WITH b AS (
  SELECT name, date // 86400 AS day, CAST(close AS DECIMAL(18,6)) AS c FROM daily_ohlc WHERE close IS NOT NULL AND isfinite(close)
), t AS (SELECT DISTINCT name, day + k.range AS t FROM b, range(20) k),
s AS (
  SELECT t.name, t.t,
    SUM(CASE WHEN b.day > t.t - 20 THEN b.c END) AS s20, COUNT(CASE WHEN b.day > t.t - 20 THEN 1 END) AS n20,
    SUM(b.c) AS s50, COUNT(*) AS n50
  FROM t JOIN b ON b.name IS NOT DISTINCT FROM t.name AND b.day > t.t - 50 AND b.day <= t.t GROUP BY t.name, t.t
)
SELECT name, CAST(to_timestamp(t * 86400) AT TIME ZONE 'UTC' AS DATE) AS result_date,
  CAST(s20 AS DOUBLE) / n20 AS ma_short, CAST(s50 AS DOUBLE) / n50 AS ma_long, s20 * n50 > s50 * n20 AS buy
FROM s
