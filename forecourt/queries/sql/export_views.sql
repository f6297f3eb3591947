-- uses: rolling_orders_sum, top_customers, top_fuel_revenue, top_spenders
-- uses: top_weeks_orders, top_weeks_revenue
SELECT view_name, 'exported' AS status, row_count, column_names
FROM (
    VALUES
        ('rolling_orders_sum', (SELECT count(*) FROM rolling_orders_sum),
            'full_name,dist_date,rolling_sum_over_orders'),
        ('top_customers', (SELECT count(*) FROM top_customers),
            'customer_name,customer_id,order_count,rnk,discount_percentage'),
        ('top_fuel_revenue', (SELECT count(*) FROM top_fuel_revenue), 'fuel_type,total_cost'),
        ('top_spenders', (SELECT count(*) FROM top_spenders), 'full_name,total_spend'),
        ('top_weeks_orders', (SELECT count(*) FROM top_weeks_orders),
            'month,week_period,weekly_orders,percentage_of_month'),
        ('top_weeks_revenue', (SELECT count(*) FROM top_weeks_revenue),
            'month,week_period,weekly_revenue,percentage_of_month')
) AS views(view_name, row_count, column_names)
