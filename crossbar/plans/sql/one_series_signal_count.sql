-- Number of rows of the one-series 20/50-bar crossover over bar_ticks.
SELECT CAST(GREATEST(COUNT(*) - 49, 0) AS BIGINT) AS rows
FROM bar_ticks WHERE close IS NOT NULL AND isfinite(close)
