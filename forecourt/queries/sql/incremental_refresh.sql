-- uses: backfill_archive, delivered_costs
SELECT
    period,
    archived_rows AS archived_orders,
    period = max(period) OVER () AS is_current,
    if(is_current, coalesce(facts, 0), NULL) AS fact_rows,
    if(is_current, coalesce(revenue, 0), NULL)::DECIMAL(28, 2) AS total_cost
FROM backfill_archive
LEFT JOIN (
    SELECT period, count(*) AS facts, sum(total_cost) AS revenue
    FROM (SELECT *, strptime(period, '%Y_%m') + INTERVAL 1 MONTH AS as_of FROM delivered_costs)
    WHERE order_date BETWEEN as_of - INTERVAL 3 YEAR AND as_of + INTERVAL 365 DAY
    GROUP BY period
) USING (period)
WHERE entity = 'orders'
  AND period IN (SELECT period FROM period_files WHERE file_name = 'orders.csv')
