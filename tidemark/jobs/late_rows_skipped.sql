-- Staged feed rows of a batch after the first whose date is not after the table's newest date before that batch.
WITH s AS (
  SELECT transaction_id, order_date, ingested_at, (ingested_at AT TIME ZONE 'UTC')::DATE AS d
  FROM raw_sales WHERE order_date >= DATE '2018-01-01'),
first_day AS (SELECT min(d) AS f FROM s)
SELECT x.transaction_id, x.order_date, x.ingested_at AT TIME ZONE 'UTC' AS ingested_at,
  (SELECT max(y.order_date) FROM s y WHERE y.d < x.d) AS high_water_date
FROM s x, first_day
WHERE x.d > first_day.f AND x.order_date <= (SELECT max(y.order_date) FROM s y WHERE y.d < x.d)
