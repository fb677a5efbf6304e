-- Per-customer RFM scores, code and segment (exact quartiles, analysis date 2026-01-01).
WITH base AS (
  SELECT customer_id,
         date_diff('day', max(order_date), DATE '2026-01-01')::BIGINT AS recency_days,
         count(DISTINCT order_id)::BIGINT AS frequency,
         sum(order_amount)::DECIMAL(28,2) AS monetary
  FROM shop_orders
  WHERE order_status = 'completed' AND order_date >= DATE '2025-01-01'
  GROUP BY customer_id),
r AS (SELECT recency_days AS v, row_number() OVER (ORDER BY recency_days) AS rn, count(*) OVER () AS n FROM base),
f AS (SELECT frequency AS v, row_number() OVER (ORDER BY frequency) AS rn, count(*) OVER () AS n FROM base),
m AS (SELECT monetary AS v, row_number() OVER (ORDER BY monetary) AS rn, count(*) OVER () AS n
      FROM base WHERE monetary IS NOT NULL),
q AS (SELECT
  (SELECT v FROM r WHERE rn = ceil(n * 0.25)) AS r25, (SELECT v FROM r WHERE rn = ceil(n * 0.50)) AS r50,
  (SELECT v FROM r WHERE rn = ceil(n * 0.75)) AS r75, (SELECT v FROM f WHERE rn = ceil(n * 0.25)) AS f25,
  (SELECT v FROM f WHERE rn = ceil(n * 0.50)) AS f50, (SELECT v FROM f WHERE rn = ceil(n * 0.75)) AS f75,
  (SELECT v FROM m WHERE rn = ceil(n * 0.25)) AS m25, (SELECT v FROM m WHERE rn = ceil(n * 0.50)) AS m50,
  (SELECT v FROM m WHERE rn = ceil(n * 0.75)) AS m75),
scored AS (
  SELECT b.*,
    CASE WHEN recency_days <= r25 THEN 4 WHEN recency_days <= r50 THEN 3 WHEN recency_days <= r75 THEN 2 ELSE 1 END AS rs,
    CASE WHEN frequency >= f75 THEN 4 WHEN frequency >= f50 THEN 3 WHEN frequency >= f25 THEN 2 ELSE 1 END AS fs,
    CASE WHEN monetary >= m75 THEN 4 WHEN monetary >= m50 THEN 3 WHEN monetary >= m25 THEN 2 ELSE 1 END AS ms
  FROM base b, q),
seg AS (
  SELECT *, rs::VARCHAR || fs::VARCHAR || ms::VARCHAR AS code,
    CASE WHEN rs::VARCHAR || fs::VARCHAR || ms::VARCHAR IN ('444', '344', '434') THEN 'Champions'
         WHEN rs >= 3 AND fs >= 3 AND ms >= 3 THEN 'Loyal Customers'
         WHEN ms >= 3 AND (rs = 4 OR (rs >= 3 AND fs >= 2)) THEN 'Potential Loyalists'
         WHEN rs = 4 AND fs = 1 THEN 'Recent Customers'
         WHEN rs = 2 AND fs >= 3 AND ms >= 3 THEN 'At Risk'
         WHEN rs <= 2 AND fs = 4 AND ms = 4 THEN 'Cant Lose Them'
         WHEN rs <= 2 AND fs <= 2 THEN 'Hibernating'
         WHEN rs = 1 THEN 'Lost'
         ELSE 'Others' END AS segment
  FROM scored)
SELECT customer_id, recency_days, frequency, monetary, rs::INTEGER AS recency_score, fs::INTEGER AS frequency_score,
       ms::INTEGER AS monetary_score, code AS rfm_score_combined, segment AS customer_segment
FROM seg
