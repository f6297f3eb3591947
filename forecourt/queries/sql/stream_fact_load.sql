-- uses: costed_orders
SELECT
    order_id,
    order_status,
    order_date,
    customer_id,
    trailer_id,
    product_id,
    fuel_id,
    received_at,
    COLUMNS('_cost$')
FROM costed_orders
