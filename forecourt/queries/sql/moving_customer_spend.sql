-- uses: completed_orders
SELECT
    customer_id,
    order_date AS dist_date,
    sum(total_cost)::DECIMAL(28, 2) AS day_spend,
    sum(sum(total_cost)) OVER (so_far RANGE INTERVAL 29 DAY PRECEDING)::DECIMAL(28, 2)
        AS spend_30_days,
    sum(sum(total_cost)) OVER so_far::DECIMAL(28, 2) AS cumulative_spend
FROM completed_orders
GROUP BY customer_id, order_date
WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date)
