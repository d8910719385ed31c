-- Mean close of the bars of bar_ticks valid at each instant, 50-tick lifetimes,
-- as intervals between consecutive change points.
WITH b AS (SELECT tick, CAST(close AS DECIMAL(18,6)) AS c FROM bar_ticks WHERE close IS NOT NULL AND isfinite(close)),
p AS (SELECT DISTINCT tick AS pt FROM b UNION SELECT DISTINCT tick + 50 FROM b),
i AS (SELECT pt AS valid_from, LEAD(pt) OVER (ORDER BY pt) AS valid_to FROM p)
SELECT i.valid_from, i.valid_to, COUNT(*) AS n, CAST(SUM(b.c) AS DOUBLE) / COUNT(*) AS mean_close
FROM i JOIN b ON b.tick <= i.valid_from AND i.valid_from < b.tick + 50
GROUP BY i.valid_from, i.valid_to
