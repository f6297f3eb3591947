-- uses: completed_orders
SELECT
    fuel_type,
    count(*) AS sale_count,
    sum(value)::DECIMAL(28, 2) AS pumped_value,
    count(*) FILTER (charges = 0) AS unbilled_sales,
    sum(if(charges = 0, value, 0))::DECIMAL(28, 2) AS unbilled_value,
    count(*) FILTER (charges > 1) AS shared_sales,
    sum(value * greatest(charges - 1, 0))::DECIMAL(28, 2) AS overbilled_value,
    sum(value * charges)::DECIMAL(28, 2) AS billed_value
FROM (
    SELECT
        fuel_type,
        amount::BIGINT * fuel_price * 0.01 AS value,
        (SELECT count(*) FROM completed_orders o WHERE o.fuel_id = sale.fuel_id) AS charges
    FROM production_fuel sale
)
GROUP BY ALL
