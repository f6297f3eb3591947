-- uses: completed_orders
SELECT
    customer_id,
    full_name,
    count(*) AS order_count,
    sum(total_cost)::DECIMAL(28, 2) AS total_spend,
    rank() OVER (ORDER BY total_spend DESC) AS rnk
FROM completed_orders
GROUP BY customer_id, full_name
QUALIFY rnk <= 5
