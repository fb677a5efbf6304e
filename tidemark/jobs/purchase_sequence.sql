-- Each customer's orders numbered by date then order id, with days since the previous order.
WITH p AS (
  SELECT customer_id, order_id, min(order_date) AS order_date, sum(order_amount)::DECIMAL(28,2) AS amount
  FROM shop_orders
  WHERE order_status = 'completed' AND customer_id IS NOT NULL AND order_id IS NOT NULL
  GROUP BY 1, 2)
SELECT customer_id, order_id, order_date, amount,
  row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id)::BIGINT AS order_seq,
  date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id), order_date)::BIGINT
    AS days_since_prev
FROM p
