-- Per name and non-empty 50-day window of daily_ohlc: count, first, last and mean of the
-- closes after the end minus 21 days, in (date, close) order.
WITH b AS (
  SELECT name, date, close FROM daily_ohlc WHERE close IS NOT NULL AND isfinite(close)
), e AS (SELECT DISTINCT name, (date // 86400) + k.range + 1 AS d FROM b, range(50) k),
j AS (
  SELECT e.name, e.d, b.date, b.close, b.date > (e.d - 21) * 86400 AS recent
  FROM e JOIN b ON b.name IS NOT DISTINCT FROM e.name AND b.date >= (e.d - 50) * 86400 AND b.date < e.d * 86400
)
SELECT name, make_timestamp(d * 86400 * 1000000) AS window_end,
  CAST(COUNT(*) FILTER (WHERE recent) AS INTEGER) AS n,
  arg_min(close, (date, close)) FILTER (WHERE recent) AS first_close,
  arg_max(close, (date, close)) FILTER (WHERE recent) AS last_close,
  CAST(SUM(CAST(close AS DECIMAL(18,6))) FILTER (WHERE recent) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE recent), 0) AS mean_close
FROM j GROUP BY name, d
