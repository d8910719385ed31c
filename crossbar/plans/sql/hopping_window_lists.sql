-- Per name and non-empty 50-day window of daily_ohlc: its bars as a sorted list of (date, close).
WITH b AS (
  SELECT name, date, close FROM daily_ohlc WHERE close IS NOT NULL AND isfinite(close)
), e AS (SELECT DISTINCT name, (date // 86400) + k.range + 1 AS d FROM b, range(50) k)
SELECT e.name, make_timestamp(e.d * 86400 * 1000000) AS window_end,
  list({'date': b.date, 'close': b.close} ORDER BY b.date, b.close) AS bars
FROM e JOIN b ON b.name IS NOT DISTINCT FROM e.name AND b.date >= (e.d - 50) * 86400 AND b.date < e.d * 86400
GROUP BY e.name, e.d
