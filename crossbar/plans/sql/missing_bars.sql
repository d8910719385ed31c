-- Runs of trading days without a usable bar of a name, between days on which it has one.
WITH v AS (
  SELECT * REPLACE (translate(trim(name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name)
  FROM daily_ohlc WHERE close IS NOT NULL AND isfinite(close)
), bars AS (
  SELECT * FROM v WHERE name <> ''
  QUALIFY ROW_NUMBER() OVER (PARTITION BY name, date ORDER BY batch DESC, row_id DESC) = 1
), present AS (
  SELECT DISTINCT name, date // 86400 AS day FROM bars
), days AS (
  SELECT day, ROW_NUMBER() OVER (ORDER BY day) AS no FROM (SELECT DISTINCT day FROM present)
), g AS (
  SELECT name, no + 1 AS a, LEAD(no) OVER (PARTITION BY name ORDER BY no) - 1 AS b FROM present JOIN days USING (day)
), bad AS (
  SELECT translate(trim(name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name, no
  FROM daily_ohlc JOIN days ON days.day = date // 86400 WHERE close IS NULL OR NOT isfinite(close)
)
SELECT g.name, DATE '1970-01-01' + CAST(f.day AS INT) AS first_day, DATE '1970-01-01' + CAST(l.day AS INT) AS last_day, b - a + 1 AS days,
  (SELECT COUNT(*) FROM bad WHERE bad.name = g.name AND bad.no BETWEEN a AND b) AS unusable
FROM g JOIN days f ON f.no = a JOIN days l ON l.no = b WHERE b >= a
