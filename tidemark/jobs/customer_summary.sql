-- Customer summary with email domain (between the first and second '@') and name length.
SELECT customer_id, first_name || ' ' || last_name AS full_name, lower(email) AS email_lower,
  CASE WHEN strpos(email, '@') > 0 THEN split_part(lower(email), '@', 2) END AS email_domain,
  length(first_name || ' ' || last_name)::BIGINT AS name_length
FROM raw_customers
