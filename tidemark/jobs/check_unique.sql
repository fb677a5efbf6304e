-- Staged transaction ids occurring more than once.
SELECT transaction_id, count(*)::BIGINT AS occurrences FROM raw_sales WHERE order_date >= DATE '2018-01-01' AND transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
