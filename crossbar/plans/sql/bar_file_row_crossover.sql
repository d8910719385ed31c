-- Per name, the 20/50-bar crossover over usable bar-file rows ordered by date, file arrival, line.
WITH s AS (SELECT file_name, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM bar_csv_lines), p AS (
  SELECT file_name, line_no, CASE WHEN regexp_full_match(trim(f[1]), '-?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS date,
    CASE WHEN regexp_full_match(trim(f[2]), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(trim(f[3]), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(trim(f[4]), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(trim(f[5]), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(trim(f[6]), '-?[0-9]+') THEN TRY_CAST(trim(f[6]) AS BIGINT) END AS volume,
    NULLIF(f[7], '') AS name
  FROM s WHERE regexp_replace(line, '\r$', '') <> '' AND trim(f[1]) <> 'Date'
), b AS (
  SELECT p.file_name, p.line_no, p.name, p.date, CAST(p.close AS DECIMAL(18,6)) AS c, bf.arrived_at
  FROM p JOIN bar_files bf ON bf.file_name = p.file_name WHERE p.date IS NOT NULL AND p.close IS NOT NULL
), w AS (
  SELECT *,
    SUM(c) OVER (PARTITION BY name ORDER BY date, arrived_at, file_name, line_no ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    SUM(c) OVER (PARTITION BY name ORDER BY date, arrived_at, file_name, line_no ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
    ROW_NUMBER() OVER (PARTITION BY name ORDER BY date, arrived_at, file_name, line_no) AS rn
  FROM b
)
SELECT file_name, line_no, name, date, CAST(s20 AS DOUBLE) / 20 AS ma_short, CAST(s50 AS DOUBLE) / 50 AS ma_long,
  s20 * 50 > s50 * 20 AS buy
FROM w WHERE rn >= 50
