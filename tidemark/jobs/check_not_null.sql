-- Customer rows without an email.
SELECT customer_id, first_name, last_name, email, updated_at AT TIME ZONE 'UTC' AS updated_at FROM raw_customers WHERE email IS NULL
