-- uses: completed_orders
SELECT
    order_date,
    fuel_type,
    count(*) AS order_count,
    sum(fuel_amount)::BIGINT AS litres,
    sum(fuel_cost)::DECIMAL(28, 2) AS revenue
FROM completed_orders
GROUP BY ALL
