-- uses: costed_orders
SELECT
    order_id,
    order_status,
    total_cost,
    order_date AS full_date,
    isodow(order_date) >= 6 AS is_weekend,
    customer_id,
    full_name,
    product_id,
    category,
    if(o.registry_number IS NULL, NULL, o.trailer_id) AS trailer_id,
    o.registry_number::VARCHAR AS registry_number,
    fuel_id,
    fuel_type
FROM costed_orders o
