-- Per name, every non-empty 50-day window of daily_ohlc with its end and the end's UTC date.
WITH b AS (SELECT name, date FROM daily_ohlc WHERE close IS NOT NULL AND isfinite(close)),
e AS (SELECT DISTINCT name, (date // 86400) + k.range + 1 AS d FROM b, range(50) k)
SELECT name, make_timestamp(d * 86400 * 1000000) AS window_end, CAST(to_timestamp(d * 86400) AT TIME ZONE 'UTC' AS DATE) AS result_date FROM e
