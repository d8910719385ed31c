-- Each year's window sizes, chosen by the mean return after buy flags in all earlier years.
WITH v AS (
  SELECT * REPLACE (translate(trim(name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name)
  FROM daily_ohlc WHERE close IS NOT NULL AND isfinite(close)
), bars AS (
  SELECT * FROM v WHERE name <> ''
  QUALIFY ROW_NUMBER() OVER (PARTITION BY name, date ORDER BY batch DESC, row_id DESC) = 1
), p AS (
  SELECT s.range AS short_size, l.range AS long_size FROM range(5, 41) s, range(50, 101) l
  WHERE s.range IN (5, 10, 20, 30, 40) AND l.range IN (50, 75, 100)
), r AS (
  SELECT name, date, close, ROW_NUMBER() OVER n AS rn, SUM(CAST(close AS DECIMAL(18,6))) OVER n AS total,
    LEAD(close) OVER n AS next_close, LEAD(date) OVER n AS next_date
  FROM bars WINDOW n AS (PARTITION BY name ORDER BY date)
), j AS (
  SELECT p.*, r.next_close / r.close - 1 AS ret, year(make_timestamp(r.next_date * 1000000)) AS year,
    (r.total - s.total) * long_size > (r.total - l.total) * short_size AS buy
  FROM p, (SELECT * FROM r UNION ALL SELECT DISTINCT name, NULL, NULL, 0, 0, NULL, NULL FROM r) r
  JOIN r s ON s.name = r.name AND s.rn = r.rn - short_size
  JOIN (SELECT name, rn, total FROM r UNION ALL SELECT DISTINCT name, 0, 0 FROM r) l ON l.name = r.name AND l.rn = r.rn - long_size
  WHERE r.rn >= 100 AND r.next_close IS NOT NULL AND r.close <> 0
), y AS (
  SELECT year, short_size, long_size, COUNT(*) AS bars, COUNT(*) FILTER (buy) AS buys, SUM(ret) FILTER (buy) AS buy_sum, AVG(ret) AS market_return
  FROM j GROUP BY ALL
), q AS (
  SELECT *, SUM(buy_sum) OVER b / NULLIF(SUM(buys) OVER b, 0) AS past_return
  FROM y WINDOW b AS (PARTITION BY short_size, long_size ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), c AS (
  SELECT *, MAX(past_return) OVER (PARTITION BY year) AS best FROM q WHERE past_return IS NOT NULL
)
SELECT year, short_size, long_size, past_return, bars, buys, buy_sum / NULLIF(buys, 0) AS buy_return, market_return
FROM c WHERE past_return >= best - 1e-12
QUALIFY ROW_NUMBER() OVER (PARTITION BY year ORDER BY short_size, long_size) = 1
