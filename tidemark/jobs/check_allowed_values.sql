-- Staged sales whose channel is not exactly 'online' or 'store'.
SELECT transaction_id, order_date, channel, customer_segment, product_category, amount FROM raw_sales WHERE order_date >= DATE '2018-01-01' AND channel NOT IN ('online', 'store')
