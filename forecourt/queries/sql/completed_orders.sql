-- uses: costed_orders
SELECT * FROM costed_orders WHERE order_status = 'completed'
