-- uses: clean_fuel
SELECT
    order_id,
    order_date,
    fuel_id,
    fuel_type,
    transaction_date,
    (amount::BIGINT * fuel_price * 0.01)::DECIMAL(18, 2) AS fuel_cost
FROM stg_orders
JOIN clean_fuel USING (fuel_id)
WHERE order_date - transaction_date BETWEEN 0 AND 7
