-- New versus returning customers and their revenue per month.
WITH o AS (SELECT * FROM shop_orders WHERE order_status = 'completed' AND customer_id IS NOT NULL),
f AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS first_month FROM o GROUP BY 1),
cm AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month, sum(order_amount) AS rev FROM o GROUP BY 1, 2)
SELECT month,
  count(*) FILTER (WHERE month = first_month)::BIGINT AS new_customers,
  count(*) FILTER (WHERE month > first_month)::BIGINT AS returning_customers,
  coalesce(sum(rev) FILTER (WHERE month = first_month), 0)::DOUBLE AS new_revenue,
  coalesce(sum(rev) FILTER (WHERE month > first_month), 0)::DOUBLE AS returning_revenue
FROM cm JOIN f USING (customer_id) GROUP BY month
