-- Channel days three or more population standard deviations from the channel's mean daily total.
WITH d AS (
  SELECT channel, order_date, sum(amount)::BIGINT AS total FROM raw_sales
  WHERE order_date >= DATE '2018-01-01' AND amount IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, avg(total::DOUBLE) OVER (PARTITION BY channel) AS mean,
        stddev_pop(total::DOUBLE) OVER (PARTITION BY channel) AS std FROM d)
SELECT channel, order_date, total, mean, std, (total - mean) / std AS z
FROM s WHERE std > 0 AND abs(total - mean) >= 3 * std
