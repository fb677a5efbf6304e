-- First full load of staged sales, stamped with the run time.
SELECT transaction_id, order_date, channel, customer_segment, product_category, amount,
  TIMESTAMP '2026-01-02 00:00:00' AS processed_at
FROM raw_sales WHERE order_date >= DATE '2018-01-01'
