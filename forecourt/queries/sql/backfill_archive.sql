-- uses: delivery_file_check, delivered_orders
SELECT
    period,
    entity,
    count(*) FILTER (staged) AS staged_rows,
    count(*) FILTER (cleaned) AS cleaned_rows,
    count(*) FILTER (archived) AS archived_rows,
    DATE '2025-07-30' AS load_date
FROM delivery_file_check
JOIN entity_files USING (file_name)
LEFT JOIN (
    SELECT period, entity, true, is_clean, false FROM delivered_parents
    UNION ALL SELECT period, entity, false, false, true FROM archived_parents
    UNION ALL SELECT period, 'orders', true, is_clean, is_promoted FROM delivered_orders
) AS reached(period, entity, staged, cleaned, archived) USING (period, entity)
GROUP BY period, entity
