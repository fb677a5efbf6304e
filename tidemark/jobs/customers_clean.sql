-- Customer model: names, full name and lower-case email, one row per raw row.
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, lower(email) AS email_lower
FROM raw_customers
