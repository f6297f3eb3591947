-- uses: costed_orders
SELECT
    customer_id,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    sum(total_cost)::DECIMAL(28, 2) AS total_spend,
    count(order_id) FILTER (order_status = 'completed' AND order_date >= DATE '2025-01-30')
        AS loyalty_orders
FROM costed_orders
GROUP BY ALL
