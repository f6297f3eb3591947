-- uses: rolling_orders_sum
SELECT *, min(dist_date) OVER () AS slicer_min, max(dist_date) OVER () AS slicer_max
FROM rolling_orders_sum
QUALIFY dist_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
