-- 2024 monthly revenue against the same month of 2023, growth rounded half away from zero.
WITH m AS (
  SELECT date_trunc('month', order_date)::DATE AS month, sum(order_amount) AS rev, count(*) AS n
  FROM shop_orders WHERE year(order_date) IN (2023, 2024) GROUP BY 1)
SELECT c.month, c.rev::DOUBLE AS current_revenue, p.rev::DOUBLE AS previous_revenue,
  CASE WHEN p.rev <> 0 THEN
    (sign((c.rev - p.rev) * p.rev) * ((2 * abs((c.rev - p.rev) * 100)::HUGEINT * 100 * 100 + abs(p.rev * 100)::HUGEINT)
      // (2 * abs(p.rev * 100)::HUGEINT)))::DOUBLE / 100 END AS growth_rate
FROM m c LEFT JOIN m p ON p.month = c.month - INTERVAL 1 YEAR
WHERE year(c.month) = 2024
