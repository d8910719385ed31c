-- Per name and non-empty 50-day window of daily_ohlc: the recent-part mean a user function returns.
WITH b AS (
  SELECT name, date, CAST(close AS DECIMAL(18,6)) AS c FROM daily_ohlc WHERE close IS NOT NULL AND isfinite(close)
), e AS (SELECT DISTINCT name, (date // 86400) + k.range + 1 AS d FROM b, range(50) k)
SELECT e.name, make_timestamp(e.d * 86400 * 1000000) AS window_end,
  CAST(SUM(CASE WHEN b.date > (e.d - 21) * 86400 THEN b.c END) AS DOUBLE) / NULLIF(COUNT(CASE WHEN b.date > (e.d - 21) * 86400 THEN 1 END), 0) AS value
FROM e JOIN b ON b.name IS NOT DISTINCT FROM e.name AND b.date >= (e.d - 50) * 86400 AND b.date < e.d * 86400
GROUP BY e.name, e.d
