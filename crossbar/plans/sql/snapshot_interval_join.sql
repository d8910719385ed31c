-- 50-tick and 20-tick snapshot means of bar_ticks joined where their intervals overlap.
WITH b AS (SELECT tick, CAST(close AS DECIMAL(18,6)) AS c FROM bar_ticks WHERE close IS NOT NULL AND isfinite(close)),
pl AS (SELECT DISTINCT tick AS pt FROM b UNION SELECT DISTINCT tick + 50 FROM b),
il AS (SELECT pt AS f, LEAD(pt) OVER (ORDER BY pt) AS t FROM pl),
l AS (SELECT il.f, il.t, SUM(b.c) AS s, COUNT(*) AS n FROM il JOIN b ON b.tick <= il.f AND il.f < b.tick + 50 GROUP BY il.f, il.t),
ps AS (SELECT DISTINCT tick AS pt FROM b UNION SELECT DISTINCT tick + 20 FROM b),
isr AS (SELECT pt AS f, LEAD(pt) OVER (ORDER BY pt) AS t FROM ps),
r AS (SELECT isr.f, isr.t, SUM(b.c) AS s, COUNT(*) AS n FROM isr JOIN b ON b.tick <= isr.f AND isr.f < b.tick + 20 GROUP BY isr.f, isr.t)
SELECT GREATEST(l.f, r.f) AS valid_from, LEAST(l.t, r.t) AS valid_to,
  CAST(l.s AS DOUBLE) / l.n AS ma_long, CAST(r.s AS DOUBLE) / r.n AS ma_short
FROM l JOIN r ON l.f < r.t AND r.f < l.t
