-- uses: clean_fuel
SELECT *
FROM (SELECT DISTINCT fuel_id, fuel_type, amount, fuel_price FROM clean_fuel)
WHERE fuel_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY fuel_id) = 1
