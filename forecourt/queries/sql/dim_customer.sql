-- uses: production_customers, hashed_ids
SELECT
    key AS customer_key,
    c.*,
    concat_ws(' ', first_name, last_name) AS full_name,
    customer_status = 'active' AS is_active
FROM production_customers c
JOIN hashed_ids ON id = customer_id
