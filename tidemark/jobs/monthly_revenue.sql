-- Revenue per month of 2024 from all orders.
SELECT date_trunc('month', order_date)::DATE AS month, sum(order_amount)::DOUBLE AS revenue
FROM shop_orders WHERE year(order_date) = 2024 GROUP BY 1
