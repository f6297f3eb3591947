-- uses: completed_orders
SELECT
    date_trunc('month', order_date)::DATE AS month,
    order_date,
    count(order_id) AS order_count,
    sum(total_cost)::DECIMAL(28, 2) AS daily_revenue
FROM completed_orders
GROUP BY order_date
