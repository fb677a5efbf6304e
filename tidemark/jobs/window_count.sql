-- Product record versions per calendar month of 2025 (lastModified parsed as UTC; junk left out).
WITH e AS (
  SELECT unnest(CAST(json_extract(body, '$.hits') AS JSON[])) AS entry
  FROM api_pages WHERE endpoint = 'products' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
r AS (SELECT CASE WHEN json_type(entry) = 'OBJECT' AND json_exists(entry, '$.data') THEN json_extract(entry, '$.data') ELSE entry END AS rec FROM e),
v AS (SELECT DISTINCT json_extract_string(rec, '$.id') AS id, json_extract_string(rec, '$.lastModified') AS lm FROM r),
t AS (
  SELECT CASE
    WHEN regexp_full_match(lm, '\d{4}-\d{2}-\d{2}') THEN try_cast(lm AS DATE)::TIMESTAMP
    WHEN regexp_full_match(lm, '\d{4}/\d{2}/\d{2}') THEN try_cast(replace(lm, '/', '-') AS DATE)::TIMESTAMP
    WHEN regexp_full_match(lm, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?') THEN try_cast(rtrim(replace(lm, 'T', ' '), 'Z') AS TIMESTAMP)
  END AS ts FROM v),
w AS (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS window_start)
SELECT w.window_start, w.window_start + INTERVAL 1 MONTH AS window_end,
  (SELECT count(*) FROM t WHERE t.ts >= w.window_start AND t.ts < w.window_start + INTERVAL 1 MONTH)::BIGINT AS records
FROM w
