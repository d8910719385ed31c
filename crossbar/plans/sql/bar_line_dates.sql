-- The tenth field of bar rows with ten or more fields, as midnight UTC of a valid yyyy-MM-dd date.
WITH s AS (SELECT file_name, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM bar_csv_lines)
SELECT file_name, line_no, f[10] AS text,
  CASE WHEN regexp_full_match(f[10], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(f[10], '%Y-%m-%d') AS TIMESTAMP) END AS ts
FROM s WHERE regexp_replace(line, '\r$', '') <> '' AND trim(f[1]) <> 'Date' AND len(f) >= 10
