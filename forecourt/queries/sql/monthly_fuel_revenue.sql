-- uses: fuel_months
SELECT
    strftime(m.first_day, '%Y-%m') AS month,
    m.* EXCLUDE (first_day),
    (m.revenue - last_month.revenue)::DECIMAL(28, 2) AS month_change,
    (m.revenue - last_year.revenue)::DECIMAL(28, 2) AS year_change
FROM fuel_months m
LEFT JOIN fuel_months last_month
    ON last_month.fuel_type = m.fuel_type AND last_month.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN fuel_months last_year
    ON last_year.fuel_type = m.fuel_type AND last_year.first_day = m.first_day - INTERVAL 1 YEAR
