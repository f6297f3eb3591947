-- uses: clean_fuel
SELECT
    fuel_id,
    fuel_type,
    transaction_date,
    fuel_price,
    median(fuel_price) OVER peers::DECIMAL(18, 1) AS median_price
FROM clean_fuel
WHERE transaction_date IS NOT NULL
WINDOW peers AS (PARTITION BY fuel_type, date_trunc('month', transaction_date))
QUALIFY 5 * abs(fuel_price - median_price) > abs(median_price)
