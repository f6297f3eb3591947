-- The production orders with their parents' attributes and their costs.
-- uses: promote_orders, categorised_products
SELECT
    o.*,
    strftime(order_date, '%Y-%m') AS month,
    concat_ws(' ', first_name, last_name) AS full_name,
    customer_status,
    fuel_type,
    product_type,
    category,
    registry_number,
    amount AS fuel_amount,
    (amount::BIGINT * fuel_price * 0.01)::DECIMAL(18, 2) AS fuel_cost,
    (coalesce(price, 0) * 0.01)::DECIMAL(18, 2) AS product_cost,
    if(o.trailer_id IS NULL, 0, 50)::DECIMAL(18, 2) AS trailer_cost,
    (fuel_cost + product_cost + trailer_cost)::DECIMAL(18, 2) AS total_cost
FROM checked_orders o
JOIN production_customers USING (customer_id)
JOIN production_fuel USING (fuel_id)
LEFT JOIN categorised_products USING (product_id)
LEFT JOIN promote_trailers USING (trailer_id)
WHERE fails_promotion IS NULL
