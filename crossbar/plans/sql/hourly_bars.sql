-- Hourly bars per name of bar_ticks, re-delivered bars counted once.
WITH b AS (
  SELECT name, tick, open, high, low, close, volume, MIN(bar_id) AS bar_id
  FROM bar_ticks WHERE close IS NOT NULL AND isfinite(close) GROUP BY ALL
), p AS (
  SELECT name, tick // 3600 AS hour, UNNEST([open, high, low, close]) AS price FROM b
), r AS (
  SELECT name, hour, MAX(price) AS high, MIN(price) AS low FROM p WHERE isfinite(price) GROUP BY ALL
), h AS (
  SELECT name, tick // 3600 AS hour, FIRST(open ORDER BY tick, bar_id) FILTER (isfinite(open)) AS open,
    LAST(close ORDER BY tick, bar_id) AS close, CAST(SUM(volume) AS BIGINT) AS volume, COUNT(*) AS bars
  FROM b GROUP BY ALL
)
SELECT h.name, h.hour, open, high, low, close, volume, bars FROM h JOIN r ON h.name IS NOT DISTINCT FROM r.name AND h.hour = r.hour
