-- Staged sales deduplicated to the latest delivery of each transaction id.
SELECT DISTINCT ON (transaction_id) transaction_id, order_date, channel, customer_segment, product_category, amount,
  ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM raw_sales WHERE order_date >= DATE '2018-01-01'
ORDER BY transaction_id, ingested_at DESC, order_date DESC NULLS LAST, channel DESC NULLS LAST, customer_segment DESC NULLS LAST, product_category DESC NULLS LAST, amount DESC NULLS LAST
