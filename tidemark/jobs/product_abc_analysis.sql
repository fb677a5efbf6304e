-- Products classed A, B, C by cumulative line revenue.
WITH r AS (
  SELECT product_code, sum(quantity * unit_price)::DECIMAL(38,2) AS revenue FROM order_lines
  WHERE product_code IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1),
k AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_code)::BIGINT AS rank,
        sum(revenue) OVER (ORDER BY revenue DESC, product_code ROWS UNBOUNDED PRECEDING) AS cum,
        sum(revenue) OVER () AS total FROM r)
SELECT product_code, revenue, rank, revenue::DOUBLE / total::DOUBLE AS share, cum::DOUBLE / total::DOUBLE AS cumulative_share,
  CASE WHEN (cum - revenue) * 10 < 8 * total THEN 'A' WHEN (cum - revenue) * 100 < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM k
