-- uses: rolling_orders_sum, top_customers
SELECT * FROM rolling_orders_sum WHERE full_name IN (SELECT customer_name FROM top_customers)
