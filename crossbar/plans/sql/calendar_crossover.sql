-- Per name and UTC midnight E with a bar of daily_ohlc in [E - 50 days, E): means over
-- that window and over (E - 21 days, E), and the exact buy flag.
WITH b AS (
  SELECT name, date, CAST(close AS DECIMAL(18,6)) AS c FROM daily_ohlc WHERE close IS NOT NULL AND isfinite(close)
), e AS (
  SELECT DISTINCT name, (date // 86400) + k.range + 1 AS d FROM b, range(50) k
), s AS (
  SELECT e.name, e.d,
    SUM(b.c) AS sl, COUNT(*) AS nl,
    SUM(CASE WHEN b.date > e.d * 86400 - 21 * 86400 THEN b.c END) AS ss,
    COUNT(CASE WHEN b.date > e.d * 86400 - 21 * 86400 THEN 1 END) AS ns
  FROM e JOIN b ON b.name IS NOT DISTINCT FROM e.name AND b.date >= e.d * 86400 - 50 * 86400 AND b.date < e.d * 86400
  GROUP BY e.name, e.d
)
SELECT name, CAST(to_timestamp(d * 86400) AT TIME ZONE 'UTC' AS DATE) AS result_date,
  CASE WHEN ns > 0 THEN CAST(ss AS DOUBLE) / ns END AS ma_short, CAST(sl AS DOUBLE) / nl AS ma_long,
  CASE WHEN ns > 0 THEN ss * nl > sl * ns END AS buy
FROM s
