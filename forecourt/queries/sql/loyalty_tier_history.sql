-- uses: completed_orders
SELECT
    *,
    [0.15, 0.10, 0.05][rnk] AS discount_percentage,
    round(
        discount_percentage * (
            SELECT coalesce(sum(total_cost), 0)::DECIMAL(28, 2)
            FROM completed_orders o
            WHERE o.customer_id = winners.customer_id
              AND date_trunc('month', order_date) = tier_date
        ),
        2
    )::DECIMAL(28, 2) AS discount_cost
FROM (
    SELECT
        day::DATE AS tier_date,
        customer_id,
        count(order_id) AS order_count,
        dense_rank() OVER (PARTITION BY day ORDER BY order_count DESC) AS rnk
    FROM generate_series(DATE '2023-02-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS firsts(day)
    JOIN completed_orders ON order_date >= day - INTERVAL 6 MONTH AND order_date < day
    GROUP BY day, customer_id
    QUALIFY rnk <= 3
) AS winners
