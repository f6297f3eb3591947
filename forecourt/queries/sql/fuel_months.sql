-- uses: completed_orders
SELECT
    date_trunc('month', order_date) AS first_day,
    fuel_type,
    sum(fuel_amount)::BIGINT AS litres,
    sum(fuel_cost)::DECIMAL(28, 2) AS revenue,
    (sign(revenue) * sign(litres)
        * (((abs(revenue) * 200)::BIGINT + abs(litres)) // nullif(2 * abs(litres), 0))
        * 0.01)::DECIMAL(18, 2) AS price_per_liter
FROM completed_orders
GROUP BY first_day, fuel_type
