-- Announced against received records per fetched window; the first good reply per offset counts.
WITH r AS (
  SELECT *, coalesce(http_status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS good
  FROM api_pages),
f AS (
  SELECT DISTINCT ON (run_id, endpoint, window_start, window_end, page_offset) *,
    (body->>'$.total')::BIGINT AS total, coalesce(json_array_length(body, '$.hits'), 0) AS n
  FROM r WHERE good ORDER BY run_id, endpoint, window_start, window_end, page_offset, fetched_at, page_id),
w AS (SELECT run_id, endpoint, window_start, window_end, count(*) FILTER (NOT good) AS failed FROM r GROUP BY ALL),
a AS (SELECT run_id, endpoint, window_start, window_end, count(*) AS pages, max(total) AS announced, sum(n)::BIGINT AS received FROM f GROUP BY ALL)
SELECT run_id, endpoint, window_start, window_end, coalesce(pages, 0) AS pages, failed AS failed_attempts, announced,
  coalesce(received, 0) AS received,
  CASE WHEN announced IS NULL THEN 'unknown' WHEN received = announced THEN 'complete' WHEN received < announced THEN 'missing' ELSE 'surplus' END AS status
FROM w LEFT JOIN a USING (run_id, endpoint, window_start, window_end)
