-- Calendar grains crossed with dimension levels, with the standard grouping id.
WITH stg AS (
  SELECT year(order_date)::BIGINT AS year, month(order_date)::BIGINT AS month,
    strftime(order_date, '%U')::BIGINT AS week, day(order_date)::BIGINT AS day,
    channel, customer_segment, product_category, amount
  FROM raw_sales WHERE order_date >= DATE '2018-01-01')
SELECT GROUPING(year, month, week, day, channel, customer_segment, product_category)::BIGINT AS grain_id,
  year, month, week, day, channel, customer_segment, product_category,
  sum(amount)::BIGINT AS total_sales, count(*)::BIGINT AS transaction_count
FROM stg
GROUP BY GROUPING SETS (
  (year, channel, customer_segment, product_category), (year, channel), (year),
  (year, month, channel, customer_segment, product_category), (year, month, channel), (year, month),
  (year, week, channel, customer_segment, product_category), (year, week, channel), (year, week),
  (year, month, day, channel, customer_segment, product_category), (year, month, day, channel), (year, month, day))
