-- Product sets of one to three items in at least 0.2% of baskets (brute force).
WITH b AS (SELECT DISTINCT order_id, product_code FROM order_lines WHERE product_code IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
one AS (SELECT [product_code] AS items, count(*) AS c FROM b GROUP BY product_code),
f1 AS (SELECT one.* FROM one, n WHERE c * 1000 >= 2 * n),
two AS (
  SELECT [x.product_code, y.product_code] AS items, count(*) AS c
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_code < y.product_code
  WHERE x.product_code IN (SELECT items[1] FROM f1) AND y.product_code IN (SELECT items[1] FROM f1)
  GROUP BY 1),
f2 AS (SELECT two.* FROM two, n WHERE c * 1000 >= 2 * n),
three AS (
  SELECT [x.product_code, y.product_code, z.product_code] AS items, count(*) AS c
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_code < y.product_code
           JOIN b z ON z.order_id = x.order_id AND y.product_code < z.product_code
  WHERE [x.product_code, y.product_code] IN (SELECT items FROM f2)
  GROUP BY 1),
f3 AS (SELECT three.* FROM three, n WHERE c * 1000 >= 2 * n),
allsets AS (SELECT * FROM f1 UNION ALL SELECT * FROM f2 UNION ALL SELECT * FROM f3)
SELECT items, len(items)::INTEGER AS size, c::BIGINT AS orders, c::DOUBLE / n AS support FROM allsets, n
