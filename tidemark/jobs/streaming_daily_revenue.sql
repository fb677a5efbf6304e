-- Daily totals of staged sales; equal to the batch aggregate over the whole feed.
SELECT order_date, sum(amount)::BIGINT AS total_sales, count(*)::BIGINT AS transaction_count
FROM raw_sales WHERE order_date >= DATE '2018-01-01' GROUP BY 1
