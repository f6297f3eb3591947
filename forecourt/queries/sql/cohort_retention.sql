-- uses: completed_orders
SELECT
    strftime(first_order, '%Y-%m') AS cohort_month,
    date_diff('month', first_order, order_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    sum(total_cost)::DECIMAL(28, 2) AS revenue,
    ((active_customers * 20000 + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(18, 2)
        AS retention_percentage
FROM completed_orders
JOIN (
    SELECT
        customer_id,
        min(order_date) AS first_order,
        count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM completed_orders
    GROUP BY customer_id
) USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
