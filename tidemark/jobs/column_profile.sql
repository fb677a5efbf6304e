-- Nulls, distinct values and range of every column of the sales feed.
SELECT 'transaction_id' AS column_name, count(transaction_id)::BIGINT AS non_null, (count(*) - count(transaction_id))::BIGINT AS nulls,
  count(DISTINCT transaction_id)::BIGINT AS distinct_values, min(transaction_id) AS min_value, max(transaction_id) AS max_value FROM raw_sales
UNION ALL SELECT 'order_date', count(order_date), count(*) - count(order_date), count(DISTINCT order_date),
  strftime(min(order_date), '%Y-%m-%d'), strftime(max(order_date), '%Y-%m-%d') FROM raw_sales
UNION ALL SELECT 'channel', count(channel), count(*) - count(channel), count(DISTINCT channel), min(channel), max(channel) FROM raw_sales
UNION ALL SELECT 'customer_segment', count(customer_segment), count(*) - count(customer_segment), count(DISTINCT customer_segment),
  min(customer_segment), max(customer_segment) FROM raw_sales
UNION ALL SELECT 'product_category', count(product_category), count(*) - count(product_category), count(DISTINCT product_category),
  min(product_category), max(product_category) FROM raw_sales
UNION ALL SELECT 'amount', count(amount), count(*) - count(amount), count(DISTINCT amount), min(amount)::VARCHAR, max(amount)::VARCHAR FROM raw_sales
UNION ALL SELECT 'ingested_at', count(ingested_at), count(*) - count(ingested_at), count(DISTINCT ingested_at),
  strftime(min(ingested_at) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'),
  strftime(max(ingested_at) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') FROM raw_sales
