-- Each period's loaded orders, and whether cleaning and promotion keep them. The three-valued
-- NOT IN is spelled out, because a correlated one would compare every order with every parent.
-- uses: ingest_orders, archived_parents
WITH links AS (
    SELECT
        *,
        fields.period,
        unnest(['customers', 'fuel', 'trailers', 'products']) AS entity,
        unnest([true, true, false, false]) AS required,
        unnest([fields.customer_id, fields.fuel_id, fields.trailer_id, fields.product_id]) AS id
    FROM (SELECT row_number() OVER () AS line, o AS fields FROM ingest_orders o)
), clean_ids AS (
    SELECT DISTINCT period, entity, id, true AS in_cleaned FROM delivered_parents WHERE is_clean
), clean_tables AS (
    SELECT period, entity, bool_or(id IS NULL) AS has_null_id FROM clean_ids GROUP BY ALL
)
SELECT
    unnest(any_value(fields)),
    bool_and(
        CASE
            WHEN has_null_id IS NULL THEN id IS NULL AND NOT required
            ELSE id IS NULL OR has_null_id OR in_cleaned IS NOT NULL
        END
    ) AS is_clean,
    bool_and((id IS NULL AND NOT required) OR content IS NOT NULL) AS is_promoted
FROM links
LEFT JOIN clean_tables USING (period, entity)
LEFT JOIN clean_ids USING (period, entity, id)
LEFT JOIN archived_parents USING (period, entity, id)
GROUP BY line
