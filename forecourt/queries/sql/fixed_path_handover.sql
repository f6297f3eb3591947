-- uses: analytics_catalog, backfill_archive
SELECT
    as_of,
    'extract' AS layer,
    object_name || '.csv' AS path,
    column_names AS header_line,
    row_count,
    control_total
FROM analytics_catalog
WHERE object_name LIKE 'top%' OR object_name = 'rolling_orders_sum'
UNION ALL
SELECT
    as_of,
    'archive',
    period || '/' || file_name,
    array_to_string([name FOR name IN expected IF name <> 'transaction_date'], ',') || ',load_date',
    archived_rows,
    NULL
FROM (
    VALUES
        (DATE '2025-06-30', '2025_05'),
        (DATE '2025-07-30', '2025_05'),
        (DATE '2025-07-30', '2025_06')
) AS archived(as_of, period)
JOIN backfill_archive USING (period)
JOIN entity_files USING (entity)
