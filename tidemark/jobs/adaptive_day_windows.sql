-- Greedy windows over 2025 with cap 1500, cut with a recursive query straight from the rule:
-- whole days from the cursor while the next day fits, else whole hours (at least one).
WITH RECURSIVE e AS (
  SELECT unnest(CAST(json_extract(body, '$.hits') AS JSON[])) AS entry
  FROM api_pages WHERE endpoint = 'products' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
r AS (SELECT CASE WHEN json_type(entry) = 'OBJECT' AND json_exists(entry, '$.data') THEN json_extract(entry, '$.data') ELSE entry END AS rec FROM e),
vv AS (SELECT DISTINCT json_extract_string(rec, '$.id') AS id, json_extract_string(rec, '$.lastModified') AS lm FROM r),
v AS (
  SELECT CASE
    WHEN regexp_full_match(lm, '\d{4}-\d{2}-\d{2}') THEN try_cast(lm AS DATE)::TIMESTAMP
    WHEN regexp_full_match(lm, '\d{4}/\d{2}/\d{2}') THEN try_cast(replace(lm, '/', '-') AS DATE)::TIMESTAMP
    WHEN regexp_full_match(lm, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?') THEN try_cast(rtrim(replace(lm, 'T', ' '), 'Z') AS TIMESTAMP)
  END AS ts FROM vv),
w(ws, we) AS (
  SELECT TIMESTAMP '2025-01-01', NULL::TIMESTAMP
  UNION ALL
  SELECT nxt.ws, nxt.we FROM (
    SELECT CASE WHEN w.we IS NULL THEN w.ws ELSE w.we END AS ws FROM w
    WHERE w.we IS NULL OR w.we < TIMESTAMP '2026-01-01') AS cur(ws),
    LATERAL (SELECT cur.ws AS ws, CASE
      WHEN (SELECT count(*) FROM v WHERE ts >= cur.ws AND ts < least(cur.ws + INTERVAL 1 DAY, TIMESTAMP '2026-01-01')) <= 1500
      THEN least(cur.ws + INTERVAL 1 DAY * (SELECT max(k) FROM range(1, 367) t(k)
             WHERE k = 1 OR (cur.ws + INTERVAL 1 DAY * (k - 1) < TIMESTAMP '2026-01-01'
               AND (SELECT count(*) FROM v WHERE ts >= cur.ws AND ts < least(cur.ws + INTERVAL 1 DAY * k, TIMESTAMP '2026-01-01')) <= 1500)),
             TIMESTAMP '2026-01-01')
      ELSE least(cur.ws + INTERVAL 1 HOUR * (SELECT max(j) FROM range(1, 25) t(j)
             WHERE j = 1 OR (SELECT count(*) FROM v WHERE ts >= cur.ws AND ts < cur.ws + INTERVAL 1 HOUR * j) <= 1500),
             TIMESTAMP '2026-01-01')
    END AS we) AS nxt)
SELECT ws AS window_start, we AS window_end,
  (SELECT count(*) FROM v WHERE ts >= ws AND ts < we)::BIGINT AS records,
  (SELECT count(*) FROM v WHERE ts >= ws AND ts < we) > 1500 AS over_cap
FROM w WHERE we IS NOT NULL
