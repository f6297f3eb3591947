-- uses: delivered_costs
WITH runs(as_of, period) AS (
    VALUES (DATE '2025-06-30', '2025_05'), (DATE '2025-07-30', '2025_06')
), facts AS (
    SELECT *, date_trunc('month', order_date) AS month, least((day(order_date) - 1) // 7, 3) AS week
    FROM delivered_costs JOIN runs USING (period)
    WHERE order_date BETWEEN as_of - INTERVAL 3 YEAR AND as_of + 365
), done AS (
    SELECT * FROM facts WHERE order_status = 'completed'
), contents(as_of, object_name, amount) AS (
    SELECT as_of, 'fct_orders', total_cost FROM facts
    UNION ALL
    SELECT as_of, 'dim_' || rtrim(entity, 's'), 0
    FROM archived_parents JOIN runs USING (period)
    WHERE entity <> 'trailers' OR content[1] NOTNULL
    UNION ALL
    SELECT as_of, 'dim_date', 0
    FROM runs, generate_series(as_of - INTERVAL 3 YEAR, as_of + INTERVAL 365 DAY, INTERVAL 1 DAY)
    UNION ALL SELECT as_of, 'top_fuel_revenue', sum(fuel_cost) FROM done GROUP BY as_of, fuel_type
    UNION ALL
    SELECT as_of, 'top_weeks_revenue', sum(total_cost) FROM done GROUP BY as_of, month, week
    UNION ALL
    SELECT as_of, 'top_weeks_orders', count(DISTINCT order_date)
    FROM done
    GROUP BY as_of, month, week
    UNION ALL
    SELECT
        as_of,
        'rolling_orders_sum',
        sum(sum(total_cost)) OVER (PARTITION BY as_of, customer_id ORDER BY order_date)
    FROM facts
    GROUP BY as_of, customer_id, order_date
    UNION ALL
    SELECT as_of, 'top_spenders', total_cost
    FROM done
    QUALIFY rank() OVER (PARTITION BY as_of ORDER BY total_cost DESC) <= 5
    UNION ALL
    SELECT as_of, 'top_customers', count(order_id)
    FROM done
    WHERE order_date >= as_of - INTERVAL 6 MONTH
    GROUP BY as_of, customer_id
    QUALIFY dense_rank() OVER (PARTITION BY as_of ORDER BY count(order_id) DESC) <= 3
), objects(object_name, column_names) AS (
    VALUES
        ('dim_customer',
            'customer_key,customer_id,first_name,last_name,customer_status,full_name,is_active'),
        ('dim_date',
            'date_key,full_date,day,month,year,quarter,day_of_week,day_name,month_name,is_weekend'),
        ('dim_product', 'product_key,product_id,product_type,price,category'),
        ('dim_trailer', 'trailer_key,trailer_id,registry_number,trailer_status,is_available'),
        ('dim_fuel', 'fuel_key,fuel_id,fuel_type,price_per_liter'),
        ('fct_orders',
            'order_id,date_key,customer_key,product_key,trailer_key,fuel_key,order_status,'
            || 'order_date,fuel_amount,fuel_cost,product_cost,trailer_cost,total_cost'),
        ('rolling_orders_sum', 'full_name,dist_date,rolling_sum_over_orders'),
        ('top_customers', 'customer_name,customer_id,order_count,rnk,discount_percentage'),
        ('top_fuel_revenue', 'fuel_type,total_cost'),
        ('top_spenders', 'full_name,total_spend'),
        ('top_weeks_orders', 'month,week_period,weekly_orders,percentage_of_month'),
        ('top_weeks_revenue', 'month,week_period,weekly_revenue,percentage_of_month'),
        ('paid_orders', 'order_id,total_cost')
)
SELECT
    as_of,
    object_name,
    column_names,
    count(amount) AS row_count,
    if(object_name LIKE 'dim%', NULL, coalesce(sum(amount), 0))::DECIMAL(28, 2) AS control_total
FROM (FROM runs, objects)
LEFT JOIN (
    FROM contents
    UNION ALL SELECT as_of, 'paid_orders', total_cost FROM facts WHERE order_status = 'paid'
) USING (as_of, object_name)
GROUP BY as_of, object_name, column_names
