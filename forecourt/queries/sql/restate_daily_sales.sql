-- uses: completed_orders
SELECT
    order_date,
    count(order_id) AS order_count,
    sum(total_cost)::DECIMAL(28, 2) AS daily_revenue,
    (sum(total_cost) FILTER (received_at < TIMESTAMP '2025-06-01'))::DECIMAL(28, 2)
        AS previous_revenue,
    CASE
        WHEN previous_revenue IS NULL THEN 'inserted'
        WHEN max(received_at) >= TIMESTAMP '2025-06-01' THEN 'updated'
        ELSE 'untouched'
    END AS merge_action
FROM completed_orders
GROUP BY order_date
