-- Daily completed-order revenue with a trailing seven-day average over calendar days.
WITH o AS (SELECT * FROM shop_orders WHERE order_status = 'completed'),
days AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM o),
d AS (SELECT order_date AS day, sum(order_amount) AS rev FROM o GROUP BY 1),
full_days AS (SELECT days.day, coalesce(d.rev, 0) AS rev FROM days LEFT JOIN d USING (day))
SELECT day, rev::DOUBLE AS revenue,
  (sum(rev) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::DOUBLE / 7 AS ma_7d
FROM full_days
