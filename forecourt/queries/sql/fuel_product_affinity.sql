-- uses: completed_orders
SELECT
    fuel_type,
    product_type,
    count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY fuel_type) AS share_of_fuel,
    share_of_fuel / (sum(count(*)) OVER (PARTITION BY product_type) / sum(count(*)) OVER ()) AS lift
FROM completed_orders
WHERE product_type IS NOT NULL
GROUP BY fuel_type, product_type
