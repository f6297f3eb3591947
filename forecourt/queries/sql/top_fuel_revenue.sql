-- uses: completed_orders
SELECT fuel_type, sum(fuel_cost)::DECIMAL(28, 2) AS total_cost FROM completed_orders GROUP BY ALL
