-- Per-customer lifetime value over all completed orders.
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  date_diff('day', min(order_date), max(order_date))::BIGINT AS tenure_days,
  count(DISTINCT order_id)::BIGINT AS order_count, sum(order_amount)::DECIMAL(28,2) AS total_revenue,
  CASE WHEN count(DISTINCT order_id) > 0 THEN sum(order_amount)::DOUBLE / count(DISTINCT order_id) END AS avg_order_value
FROM shop_orders WHERE order_status = 'completed' AND customer_id IS NOT NULL
GROUP BY customer_id
