-- Latest version of each customer.
SELECT DISTINCT ON (customer_id) customer_id, first_name, last_name, email, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM raw_customers ORDER BY customer_id, updated_at DESC
