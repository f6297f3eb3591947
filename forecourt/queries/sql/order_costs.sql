-- uses: billed_orders
SELECT
    order_id,
    order_status,
    order_date,
    customer_id,
    trailer_id,
    product_id,
    fuel_id,
    fuel_amount,
    COLUMNS('_cost$')
FROM billed_orders
