-- States of each customer: versions that differ from the one before, each valid until the next.
WITH v AS (SELECT DISTINCT * FROM raw_customers),
p AS (SELECT *, lag(updated_at) OVER w AS before, lag(first_name) OVER w AS f, lag(last_name) OVER w AS l, lag(email) OVER w AS e
  FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)),
s AS (SELECT * FROM p WHERE before IS NULL OR first_name IS DISTINCT FROM f OR last_name IS DISTINCT FROM l OR email IS DISTINCT FROM e)
SELECT customer_id, first_name, last_name, email, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
FROM s
