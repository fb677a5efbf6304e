-- Staged sales by calendar day and dimensions.
WITH stg AS (SELECT transaction_id, order_date, channel, customer_segment, product_category, amount FROM raw_sales WHERE order_date >= DATE '2018-01-01')
SELECT year(order_date)::BIGINT AS year, month(order_date)::BIGINT AS month, NULL::BIGINT AS week, day(order_date)::BIGINT AS day, channel, customer_segment, product_category, sum(amount)::BIGINT AS total_sales, count(*)::BIGINT AS transaction_count FROM stg GROUP BY ALL
