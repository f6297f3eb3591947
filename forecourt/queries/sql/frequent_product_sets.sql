-- Every subset of the kinds that are frequent on their own, as a bit mask, against every basket.
-- uses: completed_orders
WITH bought AS (
    SELECT DISTINCT customer_id, product_type FROM completed_orders WHERE product_type IS NOT NULL
), kinds AS (
    SELECT product_type, 1::BIGINT << (row_number() OVER (ORDER BY product_type) - 1) AS flag
    FROM bought
    GROUP BY product_type
    HAVING 20 * count(*) >= (SELECT count(DISTINCT customer_id) FROM bought)
), baskets AS (
    SELECT bit_or(flag) AS held
    FROM bought LEFT JOIN kinds USING (product_type)
    GROUP BY customer_id
), subsets AS (
    SELECT unnest(range(1, 1::BIGINT << count(*))) AS members FROM kinds
)
SELECT
    (SELECT string_agg(product_type, '|' ORDER BY product_type) FROM kinds WHERE members & flag > 0)
        AS product_types,
    bit_count(members)::INTEGER AS set_size,
    count(*) AS customer_count,
    count(*) / (SELECT count(*) FROM baskets) AS support
FROM subsets
JOIN baskets ON held & members = members
GROUP BY members
HAVING 20 * count(*) >= (SELECT count(*) FROM baskets)
