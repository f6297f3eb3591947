-- uses: checked_orders
SELECT order_id, order_status, order_date, customer_id, trailer_id, product_id, fuel_id
FROM checked_orders
WHERE fails_cleaning IS NULL AND fails_promotion IS NULL
