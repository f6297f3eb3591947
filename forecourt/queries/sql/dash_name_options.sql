-- uses: costed_orders
SELECT
    full_name,
    count(DISTINCT customer_id) AS customer_count,
    row_number() OVER (ORDER BY full_name) AS list_position
FROM costed_orders
GROUP BY full_name
