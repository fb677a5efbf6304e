-- Per-customer recency, frequency and monetary value, analysis date 2026-01-01.
SELECT customer_id,
       max(order_date) AS last_order_date,
       date_diff('day', max(order_date), DATE '2026-01-01')::BIGINT AS recency_days,
       count(DISTINCT order_id)::BIGINT AS frequency,
       sum(order_amount)::DECIMAL(28,2) AS monetary
FROM shop_orders
WHERE order_status = 'completed' AND order_date >= DATE '2025-01-01'
GROUP BY customer_id
