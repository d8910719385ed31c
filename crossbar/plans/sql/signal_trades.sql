-- Runs of daily bars on which the 20-bar mean exceeds the 50-bar mean, with entry, exit and return.
WITH v AS (
  SELECT * REPLACE (translate(trim(name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name)
  FROM daily_ohlc WHERE close IS NOT NULL AND isfinite(close)
), bars AS (
  SELECT * FROM v WHERE name <> ''
  QUALIFY ROW_NUMBER() OVER (PARTITION BY name, date ORDER BY batch DESC, row_id DESC) = 1
), w AS (
  SELECT name, date, close, ROW_NUMBER() OVER n AS rn,
    SUM(CAST(close AS DECIMAL(18,6))) OVER (n ROWS 19 PRECEDING) AS s20, SUM(CAST(close AS DECIMAL(18,6))) OVER (n ROWS 49 PRECEDING) AS s50
  FROM bars WINDOW n AS (PARTITION BY name ORDER BY date)
), f AS (
  SELECT *, rn >= 50 AND s20 * 50 > s50 * 20 AS buy FROM w
), g AS (
  SELECT *, rn - SUM(CASE WHEN buy THEN 1 ELSE 0 END) OVER (PARTITION BY name ORDER BY rn) AS run,
    LEAD(date) OVER (PARTITION BY name ORDER BY rn) AS next_date, LEAD(close) OVER (PARTITION BY name ORDER BY rn) AS next_close
  FROM f
), t AS (
  SELECT name, MIN(date) AS entry_date, ARG_MIN(close, date) AS entry_close, COUNT(*) AS bars,
    FIRST(next_date ORDER BY date DESC) AS exit_date, FIRST(next_close ORDER BY date DESC) AS exit_close
  FROM g WHERE buy GROUP BY name, run
)
SELECT name, entry_date, entry_close, exit_date, exit_close, bars, exit_close / NULLIF(entry_close, 0) - 1 AS trade_return FROM t
