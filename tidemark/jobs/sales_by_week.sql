-- Staged sales by year, Sunday-based week and dimensions.
WITH stg AS (SELECT transaction_id, order_date, channel, customer_segment, product_category, amount FROM raw_sales WHERE order_date >= DATE '2018-01-01')
SELECT year(order_date)::BIGINT AS year, NULL::BIGINT AS month, strftime(order_date, '%U')::BIGINT AS week, NULL::BIGINT AS day, channel, customer_segment, product_category, sum(amount)::BIGINT AS total_sales, count(*)::BIGINT AS transaction_count FROM stg GROUP BY ALL
