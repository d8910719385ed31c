-- One bar per cleaned name and date of daily_ohlc: the valid row delivered last.
WITH v AS (
  SELECT * REPLACE (translate(trim(name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name)
  FROM daily_ohlc WHERE close IS NOT NULL AND isfinite(close)
), bars AS (
  SELECT * FROM v WHERE name <> ''
  QUALIFY ROW_NUMBER() OVER (PARTITION BY name, date ORDER BY batch DESC, row_id DESC) = 1
)
SELECT * FROM bars
