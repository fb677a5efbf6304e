-- The multi-grain fact that the whole mart build returns.
WITH stg AS (SELECT transaction_id, order_date, channel, customer_segment, product_category, amount FROM raw_sales WHERE order_date >= DATE '2018-01-01')
SELECT year(order_date)::BIGINT AS year, NULL::BIGINT AS month, NULL::BIGINT AS week, NULL::BIGINT AS day, channel, customer_segment, product_category, sum(amount)::BIGINT AS total_sales, count(*)::BIGINT AS transaction_count FROM stg GROUP BY ALL
UNION ALL
SELECT year(order_date)::BIGINT, month(order_date)::BIGINT, NULL::BIGINT, NULL::BIGINT, channel, customer_segment, product_category, sum(amount)::BIGINT AS total_sales, count(*)::BIGINT AS transaction_count FROM stg GROUP BY ALL
UNION ALL
SELECT year(order_date)::BIGINT, NULL::BIGINT, strftime(order_date, '%U')::BIGINT, NULL::BIGINT, channel, customer_segment, product_category, sum(amount)::BIGINT AS total_sales, count(*)::BIGINT AS transaction_count FROM stg GROUP BY ALL
UNION ALL
SELECT year(order_date)::BIGINT, month(order_date)::BIGINT, NULL::BIGINT, day(order_date)::BIGINT, channel, customer_segment, product_category, sum(amount)::BIGINT AS total_sales, count(*)::BIGINT AS transaction_count FROM stg GROUP BY ALL
