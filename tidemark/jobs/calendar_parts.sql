-- Calendar fields of every sale date.
SELECT transaction_id, order_date, year(order_date)::BIGINT AS year, month(order_date)::BIGINT AS month,
  strftime(order_date, '%U')::BIGINT AS week, day(order_date)::BIGINT AS day,
  date_trunc('month', order_date)::DATE AS month_start, strftime(order_date, '%Y-%m') AS label,
  date_diff('day', order_date, DATE '2026-01-01')::BIGINT AS days_to_as_of
FROM raw_sales
