SELECT * FROM stg_customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL
