-- Staged sales totals, counts and averages by product_category, channel, customer_segment.
WITH stg AS (SELECT transaction_id, order_date, channel, customer_segment, product_category, amount FROM raw_sales WHERE order_date >= DATE '2018-01-01')
SELECT product_category, channel, customer_segment, sum(amount)::BIGINT AS total_sales, count(*)::BIGINT AS transaction_count, avg(amount)::DOUBLE AS avg_sales FROM stg GROUP BY ALL
