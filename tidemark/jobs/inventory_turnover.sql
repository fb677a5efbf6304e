-- Units sold in 2025 against the average stock over the year.
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'completed' AND year(order_date) = 2025),
l AS (SELECT DISTINCT * FROM order_lines WHERE product_code IS NOT NULL AND order_id IN (SELECT order_id FROM o)),
s AS (SELECT product_code, sum(quantity)::BIGINT AS units FROM l GROUP BY 1),
c AS (SELECT DISTINCT * FROM stock_levels WHERE year(stock_date) = 2025 AND units_on_hand IS NOT NULL),
m AS (SELECT product_code, site_id, avg(units_on_hand) AS mean FROM c GROUP BY 1, 2),
h AS (SELECT product_code, sum(mean) AS stock FROM m GROUP BY 1),
t AS (SELECT product_code, coalesce(units, 0) AS units_sold, stock, CASE WHEN stock > 0 THEN coalesce(units, 0) / stock END AS turnover
  FROM s FULL JOIN h USING (product_code))
SELECT product_code, units_sold, stock AS avg_units_on_hand, turnover, CASE WHEN turnover > 0 THEN 365 / turnover END AS days_of_stock FROM t
