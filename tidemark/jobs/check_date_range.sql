-- Staged sales dated outside 2020-01-01..2025-12-31.
SELECT transaction_id, order_date, channel, customer_segment, product_category, amount FROM raw_sales WHERE order_date >= DATE '2018-01-01' AND (order_date < DATE '2020-01-01' OR order_date > DATE '2025-12-31')
