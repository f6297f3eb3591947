-- uses: rolling_orders_sum
SELECT full_name, dist_date, sum(rolling_sum_over_orders)::DECIMAL(28, 2) AS rolling_sum_over_orders
FROM rolling_orders_sum
GROUP BY ALL
