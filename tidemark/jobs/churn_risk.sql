-- Customers whose days since the last order exceed twice their usual gap (analysis date 2026-01-01).
WITH g AS (
  SELECT customer_id, min(order_date) AS f, max(order_date) AS l, count(DISTINCT order_date) AS n
  FROM shop_orders WHERE order_status = 'completed' AND customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, l AS last_order_date, date_diff('day', l, DATE '2026-01-01')::BIGINT AS days_since_last,
  date_diff('day', f, l)::DOUBLE / (n - 1) AS usual_gap_days,
  date_diff('day', l, DATE '2026-01-01') > 2 * (date_diff('day', f, l)::DOUBLE / (n - 1)) AS at_risk
FROM g WHERE n >= 2
