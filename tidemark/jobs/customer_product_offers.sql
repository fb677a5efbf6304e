-- Products paired with what a customer owns, but not owned, by their greatest confidence.
WITH b AS (SELECT DISTINCT order_id, product_code FROM order_lines WHERE product_code IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT product_code, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.product_code AS x, y.product_code AS y, count(*) AS c FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_code <> y.product_code GROUP BY 1, 2),
r AS (SELECT x, y, p.c::DOUBLE / s.c AS confidence FROM p JOIN s ON s.product_code = x, n WHERE p.c * 10000 >= 5 * n.n),
owned AS (SELECT DISTINCT customer_id, product_code FROM b JOIN shop_orders USING (order_id) WHERE order_status = 'completed' AND customer_id IS NOT NULL),
o AS (SELECT DISTINCT ON (customer_id, y) customer_id, y, x, confidence FROM owned JOIN r ON x = product_code
  WHERE (customer_id, y) NOT IN (SELECT (customer_id, product_code) FROM owned) ORDER BY customer_id, y, confidence DESC, x)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, y))::INT AS rank, y AS product_code, x AS because_of, confidence AS score
FROM o QUALIFY rank <= 5
