-- Daily return, value and drawdown of holding every name flagged buy, beside holding all names.
WITH v AS (
  SELECT * REPLACE (translate(trim(name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name)
  FROM daily_ohlc WHERE close IS NOT NULL AND isfinite(close)
), bars AS (
  SELECT * FROM v WHERE name <> ''
  QUALIFY ROW_NUMBER() OVER (PARTITION BY name, date ORDER BY batch DESC, row_id DESC) = 1
), d AS (
  SELECT name, date // 86400 AS day, ARG_MAX(close, date) AS close FROM bars GROUP BY ALL
), w AS (
  SELECT name, day, close, ROW_NUMBER() OVER n AS rn,
    SUM(CAST(close AS DECIMAL(18,6))) OVER (n ROWS 19 PRECEDING) AS s20, SUM(CAST(close AS DECIMAL(18,6))) OVER (n ROWS 49 PRECEDING) AS s50
  FROM d WINDOW n AS (PARTITION BY name ORDER BY day)
), s AS (
  SELECT LEAD(day) OVER n AS day, LEAD(close) OVER n / NULLIF(close, 0) - 1 AS ret, s20 * 50 > s50 * 20 AS held, rn
  FROM w WINDOW n AS (PARTITION BY name ORDER BY day)
), t AS (
  SELECT day, COUNT(*) AS judged, COUNT(*) FILTER (held) AS held, COALESCE(AVG(ret) FILTER (held), 0) AS strategy_return, AVG(ret) AS market_return
  FROM s WHERE rn >= 50 AND ret IS NOT NULL GROUP BY day
), c AS (
  SELECT *, PRODUCT(1 + strategy_return) OVER (ORDER BY day) AS strategy_value, PRODUCT(1 + market_return) OVER (ORDER BY day) AS market_value FROM t
)
SELECT DATE '1970-01-01' + CAST(day AS INT) AS day, judged, held, strategy_return, market_return, strategy_value, market_value,
  strategy_value / GREATEST(1, MAX(strategy_value) OVER (ORDER BY day)) - 1 AS drawdown
FROM c
