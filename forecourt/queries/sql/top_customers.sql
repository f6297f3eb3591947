-- uses: completed_orders
SELECT
    full_name AS customer_name,
    customer_id,
    count(order_id) AS order_count,
    dense_rank() OVER (ORDER BY order_count DESC) AS rnk,
    [0.15, 0.10, 0.05][rnk] AS discount_percentage
FROM completed_orders
WHERE order_date >= DATE '2025-01-30'
GROUP BY customer_id, full_name
QUALIFY rnk <= 3
