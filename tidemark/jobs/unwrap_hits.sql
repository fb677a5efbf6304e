-- One row per record entry of the landed pages; entries under a "data" key are unwrapped.
WITH p AS (
  SELECT page_id, endpoint, CAST(json_extract(body, '$.hits') AS JSON[]) AS hits FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
e AS (SELECT page_id, endpoint, hits, unnest(range(len(hits))) AS i FROM p WHERE hits IS NOT NULL)
SELECT page_id, i::INTEGER AS position, endpoint,
  (CASE WHEN json_type(hits[i + 1]) = 'OBJECT' AND json_exists(hits[i + 1], '$.data')
        THEN json_extract(hits[i + 1], '$.data') ELSE hits[i + 1] END)::VARCHAR AS record
FROM e
