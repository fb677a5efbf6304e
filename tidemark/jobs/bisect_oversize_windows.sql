-- Day windows (cap 1500) halved at their midpoint while their versions exceed 200,000 bytes, to depth 5.
WITH RECURSIVE p AS (
  SELECT page_id, endpoint, CAST(json_extract(body, '$.hits') AS JSON[]) AS hits FROM api_pages
  WHERE endpoint = 'products' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
e AS (SELECT page_id, hits, unnest(range(len(hits))) AS i FROM p WHERE hits IS NOT NULL),
r AS (
  SELECT page_id, i AS position,
    (CASE WHEN json_type(hits[i + 1]) = 'OBJECT' AND json_exists(hits[i + 1], '$.data')
          THEN json_extract(hits[i + 1], '$.data') ELSE hits[i + 1] END)::VARCHAR AS record
  FROM e),
rt AS (
  SELECT *, json_extract_string(record, '$.id') AS id, json_extract_string(record, '$.lastModified') AS lm,
    CASE
      WHEN regexp_full_match(json_extract_string(record, '$.lastModified'), '\d{4}-\d{2}-\d{2}')
        THEN try_cast(json_extract_string(record, '$.lastModified') AS DATE)::TIMESTAMP
      WHEN regexp_full_match(json_extract_string(record, '$.lastModified'), '\d{4}/\d{2}/\d{2}')
        THEN try_cast(replace(json_extract_string(record, '$.lastModified'), '/', '-') AS DATE)::TIMESTAMP
      WHEN regexp_full_match(json_extract_string(record, '$.lastModified'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
        THEN try_cast(rtrim(replace(json_extract_string(record, '$.lastModified'), 'T', ' '), 'Z') AS TIMESTAMP)
    END AS ts
  FROM r),
v AS (SELECT id, lm, ts, strlen(arg_min(record, (page_id, position))) AS size FROM rt WHERE ts IS NOT NULL GROUP BY id, lm, ts),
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
    END AS we) AS nxt),
n(ws, we, depth) AS (
  SELECT ws, we, 0 FROM w WHERE we IS NOT NULL
  UNION ALL
  SELECT c.ws, c.we, n.depth + 1 FROM n,
    LATERAL (SELECT make_timestamp(epoch_us(n.ws) + (epoch_us(n.we) - epoch_us(n.ws)) // 2) AS mid) AS m,
    LATERAL (SELECT n.ws AS ws, m.mid AS we UNION ALL SELECT m.mid, n.we) AS c
  WHERE n.depth < 5 AND coalesce((SELECT sum(size) FROM v WHERE ts >= n.ws AND ts < n.we), 0) > 200000)
SELECT ws AS window_start, we AS window_end, depth::INTEGER AS depth,
  (SELECT count(*) FROM v WHERE ts >= ws AND ts < we)::BIGINT AS records,
  coalesce((SELECT sum(size) FROM v WHERE ts >= ws AND ts < we), 0)::BIGINT AS bytes,
  coalesce((SELECT sum(size) FROM v WHERE ts >= ws AND ts < we), 0) > 200000 AS too_large
FROM n
WHERE NOT (depth < 5 AND coalesce((SELECT sum(size) FROM v WHERE ts >= ws AND ts < we), 0) > 200000)
