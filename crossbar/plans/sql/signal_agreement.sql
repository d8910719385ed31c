-- Per name, on how many days the buy flags of 20/50 bars, calendar days and one-day ticks agree.
WITH bar_flags AS (
  WITH b AS (
    SELECT row_id, name, date, CAST(close AS DECIMAL(18,6)) AS c
    FROM daily_ohlc WHERE close IS NOT NULL AND isfinite(close)
  ), w AS (
    SELECT row_id, name, date,
      SUM(c) OVER (PARTITION BY name ORDER BY date, row_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
      SUM(c) OVER (PARTITION BY name ORDER BY date, row_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
      ROW_NUMBER() OVER (PARTITION BY name ORDER BY date, row_id) AS rn
    FROM b
  )
  SELECT row_id, name, date, CAST(s20 AS DOUBLE) / 20 AS ma_short, CAST(s50 AS DOUBLE) / 50 AS ma_long,
    s20 * 50 > s50 * 20 AS buy
  FROM w WHERE rn >= 50
), calendar_flags AS (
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
), tick_flags AS (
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
), last_bar AS (
  SELECT name, DATE '1970-01-01' + CAST(date // 86400 AS INT) AS day, ARG_MAX(buy, (date, row_id)) AS bar_buy FROM bar_flags GROUP BY ALL
)
SELECT b.name, COUNT(*) AS days, COUNT(*) FILTER (bar_buy) AS bar_buys, COUNT(*) FILTER (c.buy) AS calendar_buys,
  COUNT(*) FILTER (t.buy) AS tick_buys, COUNT(*) FILTER (bar_buy = c.buy AND bar_buy = t.buy) AS all_agree
FROM last_bar b
JOIN calendar_flags c ON c.name IS NOT DISTINCT FROM b.name AND c.result_date = b.day + 1
JOIN tick_flags t ON t.name IS NOT DISTINCT FROM b.name AND t.result_date = b.day
GROUP BY b.name
