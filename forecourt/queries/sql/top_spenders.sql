-- uses: completed_orders
SELECT full_name, total_cost AS total_spend
FROM completed_orders
QUALIFY rank() OVER (ORDER BY total_cost DESC) <= 5
