-- uses: costed_orders, dim_customer, dim_product, dim_trailer, dim_fuel
SELECT
    order_id,
    strftime(order_date, '%Y%m%d')::INTEGER AS date_key,
    customer_key,
    product_key,
    trailer_key,
    fuel_key,
    order_status,
    order_date,
    fuel_amount,
    COLUMNS('_cost$')
FROM costed_orders
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_trailer USING (trailer_id)
LEFT JOIN dim_fuel USING (fuel_id)
