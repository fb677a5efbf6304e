-- Exact quartiles: the value at 1-based position ceil(q * n) of the sorted values.
WITH base AS (
  SELECT customer_id,
         date_diff('day', max(order_date), DATE '2026-01-01')::BIGINT AS r,
         count(DISTINCT order_id)::BIGINT AS f,
         sum(order_amount)::DECIMAL(28,2) AS m
  FROM shop_orders
  WHERE order_status = 'completed' AND order_date >= DATE '2025-01-01'
  GROUP BY customer_id),
r AS (SELECT r AS v, row_number() OVER (ORDER BY r) AS rn, count(*) OVER () AS n FROM base WHERE r IS NOT NULL),
f AS (SELECT f AS v, row_number() OVER (ORDER BY f) AS rn, count(*) OVER () AS n FROM base WHERE f IS NOT NULL),
m AS (SELECT m AS v, row_number() OVER (ORDER BY m) AS rn, count(*) OVER () AS n FROM base WHERE m IS NOT NULL)
SELECT
  (SELECT v FROM r WHERE rn = ceil(n * 0.25)) AS r_p25,
  (SELECT v FROM r WHERE rn = ceil(n * 0.50)) AS r_p50,
  (SELECT v FROM r WHERE rn = ceil(n * 0.75)) AS r_p75,
  (SELECT v FROM f WHERE rn = ceil(n * 0.25)) AS f_p25,
  (SELECT v FROM f WHERE rn = ceil(n * 0.50)) AS f_p50,
  (SELECT v FROM f WHERE rn = ceil(n * 0.75)) AS f_p75,
  (SELECT v FROM m WHERE rn = ceil(n * 0.25)) AS m_p25,
  (SELECT v FROM m WHERE rn = ceil(n * 0.50)) AS m_p50,
  (SELECT v FROM m WHERE rn = ceil(n * 0.75)) AS m_p75
