-- Product categories classed A, B, C by cumulative revenue share.
WITH r AS (SELECT product_category, sum(amount)::BIGINT AS revenue FROM raw_sales WHERE amount IS NOT NULL GROUP BY 1),
k AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_category ASC NULLS LAST)::BIGINT AS rank,
        sum(revenue) OVER (ORDER BY revenue DESC, product_category ASC NULLS LAST ROWS UNBOUNDED PRECEDING) AS cum,
        sum(revenue) OVER () AS total FROM r)
SELECT product_category, revenue, rank, revenue::DOUBLE / total AS share, cum::DOUBLE / total AS cumulative_share,
  CASE WHEN (cum - revenue) * 10 < 8 * total THEN 'A' WHEN (cum - revenue) * 100 < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM k
