-- uses: archived_parents
SELECT
    * EXCLUDE (hundredths),
    (sign(hundredths) * sign(litres)
        * ((2 * abs(hundredths) + abs(litres)) // nullif(2 * abs(litres), 0))::BIGINT
        * 0.01)::DECIMAL(18, 2) AS price_per_liter,
    (price_per_liter - lag(price_per_liter) OVER history)::DECIMAL(18, 2) AS price_change
FROM (
    SELECT
        period,
        content[1] AS fuel_type,
        count(*) AS sale_count,
        sum(content[2]::BIGINT)::BIGINT AS litres,
        sum(content[2]::BIGINT * content[3]::BIGINT) AS hundredths
    FROM archived_parents
    WHERE entity = 'fuel'
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY fuel_type ORDER BY period)
