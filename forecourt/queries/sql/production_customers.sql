-- uses: clean_customers
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM clean_customers WHERE customer_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
