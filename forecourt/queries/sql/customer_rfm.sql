-- uses: completed_orders
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (
    SELECT
        customer_id,
        (DATE '2025-07-30' - max(order_date))::INTEGER AS recency_days,
        count(*) AS order_count,
        sum(total_cost)::DECIMAL(28, 2) AS total_spend
    FROM completed_orders
    WHERE order_date <= DATE '2025-07-30'
    GROUP BY customer_id
)
