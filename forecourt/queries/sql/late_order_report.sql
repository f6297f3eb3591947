SELECT
    strftime(received_at, '%Y-%m') AS arrival_month,
    count(*) AS row_count,
    count(*) FILTER (delay IS NULL) AS undated_rows,
    count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (delay = 0) AS same_day_rows,
    count(*) FILTER (delay > 0) AS late_rows,
    count(*) FILTER (order_date < date_trunc('month', received_at)) AS closed_month_rows,
    (list(delay ORDER BY delay) FILTER (delay > 0))[(95 * late_rows + 99) // 100]::INTEGER
        AS p95_delay_days
FROM (SELECT *, received_at::DATE - order_date AS delay FROM stg_orders)
GROUP BY arrival_month
