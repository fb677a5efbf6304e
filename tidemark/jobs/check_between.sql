-- Staged sales with an amount outside 0..1,000,000.
SELECT transaction_id, order_date, channel, customer_segment, product_category, amount FROM raw_sales WHERE order_date >= DATE '2018-01-01' AND (amount < 0 OR amount > 1000000)
