-- The 27-check suite: failures per check (unique: distinct non-NULL values occurring more than once).
WITH cust AS (SELECT customer_id, lower(email) AS email_lower FROM raw_customers),
summ AS (SELECT customer_id, CASE WHEN strpos(email, '@') > 0 THEN split_part(lower(email), '@', 2) END AS email_domain
         FROM raw_customers),
stg AS (SELECT * FROM raw_sales WHERE order_date >= DATE '2018-01-01'),
y AS (SELECT year(order_date) AS year, sum(amount) AS total_sales FROM stg GROUP BY year(order_date), channel, customer_segment, product_category),
m AS (SELECT year(order_date) AS year, month(order_date) AS month, sum(amount) AS total_sales FROM stg
      GROUP BY year(order_date), month(order_date), channel, customer_segment, product_category),
ch AS (SELECT channel, sum(amount) AS total_sales FROM stg GROUP BY channel, customer_segment, product_category),
ch2 AS (SELECT product_category, sum(amount) AS total_sales FROM stg GROUP BY channel, customer_segment, product_category),
checks(model, column_name, check_name, severity, failures) AS (
  SELECT 'customers_clean', 'customer_id', 'unique', 'error', (SELECT count(*) FROM (SELECT customer_id FROM cust WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'customers_clean', 'customer_id', 'not_null', 'error', (SELECT count(*) FROM cust WHERE customer_id IS NULL)
  UNION ALL SELECT 'customers_clean', 'email_lower', 'unique', 'error', (SELECT count(*) FROM (SELECT email_lower FROM cust WHERE email_lower IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'customers_clean', 'email_lower', 'not_null', 'error', (SELECT count(*) FROM cust WHERE email_lower IS NULL)
  UNION ALL SELECT 'customer_summary', 'customer_id', 'unique', 'error', (SELECT count(*) FROM (SELECT customer_id FROM summ WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'customer_summary', 'customer_id', 'not_null', 'error', (SELECT count(*) FROM summ WHERE customer_id IS NULL)
  UNION ALL SELECT 'customer_summary', 'email_domain', 'not_null', 'error', (SELECT count(*) FROM summ WHERE email_domain IS NULL)
  UNION ALL SELECT 'stage_sales', 'transaction_id', 'unique', 'error', (SELECT count(*) FROM (SELECT transaction_id FROM stg WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stage_sales', 'transaction_id', 'not_null', 'error', (SELECT count(*) FROM stg WHERE transaction_id IS NULL)
  UNION ALL SELECT 'stage_sales', 'order_date', 'not_null', 'error', (SELECT count(*) FROM stg WHERE order_date IS NULL)
  UNION ALL SELECT 'stage_sales', 'order_date', 'date_range', 'warn', (SELECT count(*) FROM stg WHERE order_date < DATE '2020-01-01' OR order_date > DATE '2025-12-31')
  UNION ALL SELECT 'stage_sales', 'amount', 'not_null', 'error', (SELECT count(*) FROM stg WHERE amount IS NULL)
  UNION ALL SELECT 'stage_sales', 'amount', 'positive', 'error', (SELECT count(*) FROM stg WHERE amount <= 0)
  UNION ALL SELECT 'stage_sales', 'amount', 'between', 'warn', (SELECT count(*) FROM stg WHERE amount < 0 OR amount > 1000000)
  UNION ALL SELECT 'sales_by_year', 'year', 'not_null', 'error', (SELECT count(*) FROM y WHERE year IS NULL)
  UNION ALL SELECT 'sales_by_year', 'total_sales', 'not_null', 'error', (SELECT count(*) FROM y WHERE total_sales IS NULL)
  UNION ALL SELECT 'sales_by_year', 'total_sales', 'positive', 'error', (SELECT count(*) FROM y WHERE total_sales <= 0)
  UNION ALL SELECT 'sales_by_month', 'year', 'not_null', 'error', (SELECT count(*) FROM m WHERE year IS NULL)
  UNION ALL SELECT 'sales_by_month', 'month', 'not_null', 'error', (SELECT count(*) FROM m WHERE month IS NULL)
  UNION ALL SELECT 'sales_by_month', 'total_sales', 'not_null', 'error', (SELECT count(*) FROM m WHERE total_sales IS NULL)
  UNION ALL SELECT 'sales_by_month', 'total_sales', 'positive', 'error', (SELECT count(*) FROM m WHERE total_sales <= 0)
  UNION ALL SELECT 'sales_by_channel', 'channel', 'not_null', 'error', (SELECT count(*) FROM ch WHERE channel IS NULL)
  UNION ALL SELECT 'sales_by_channel', 'total_sales', 'not_null', 'error', (SELECT count(*) FROM ch WHERE total_sales IS NULL)
  UNION ALL SELECT 'sales_by_channel', 'total_sales', 'positive', 'error', (SELECT count(*) FROM ch WHERE total_sales <= 0)
  UNION ALL SELECT 'sales_by_category', 'product_category', 'not_null', 'error', (SELECT count(*) FROM ch2 WHERE product_category IS NULL)
  UNION ALL SELECT 'sales_by_category', 'total_sales', 'not_null', 'error', (SELECT count(*) FROM ch2 WHERE total_sales IS NULL)
  UNION ALL SELECT 'sales_by_category', 'total_sales', 'positive', 'error', (SELECT count(*) FROM ch2 WHERE total_sales <= 0)
)
SELECT model, column_name, check_name, severity, failures::BIGINT AS failures,
  CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM checks
