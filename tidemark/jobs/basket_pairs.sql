-- Product pairs bought together in at least 0.05% of baskets (brute force over all pairs).
WITH b AS (SELECT DISTINCT order_id, product_code FROM order_lines WHERE product_code IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT product_code AS item, count(*) AS c FROM b GROUP BY 1),
p AS (
  SELECT x.product_code AS product_a, y.product_code AS product_b, count(*) AS c
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_code < y.product_code
  GROUP BY 1, 2),
pairs AS (
  SELECT p.product_a, p.product_b, p.c::BIGINT AS orders_ab, p.c::DOUBLE / n.n AS support,
    p.c::DOUBLE / sa.c AS confidence_a_b, p.c::DOUBLE / sb.c AS confidence_b_a,
    (p.c::DOUBLE / n.n) / ((sa.c::DOUBLE / n.n) * (sb.c::DOUBLE / n.n)) AS lift
  FROM p, n, s sa, s sb
  WHERE sa.item = p.product_a AND sb.item = p.product_b AND p.c * 10000 >= 5 * n.n)
SELECT * FROM pairs
