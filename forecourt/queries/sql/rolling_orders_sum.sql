-- uses: costed_orders
SELECT
    full_name,
    order_date AS dist_date,
    sum(sum(total_cost)) OVER so_far::DECIMAL(28, 2) AS rolling_sum_over_orders
FROM costed_orders
GROUP BY customer_id, full_name, order_date
WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date)
