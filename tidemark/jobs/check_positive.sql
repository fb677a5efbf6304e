-- Staged sales with an amount of zero or less.
SELECT transaction_id, order_date, channel, customer_segment, product_category, amount FROM raw_sales WHERE order_date >= DATE '2018-01-01' AND amount <= 0
