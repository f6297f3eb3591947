-- uses: delivery_file_check, delivered_lines
SELECT
    entity,
    replace(status, 'ready', 'loaded') AS status,
    data_lines AS rows_read,
    count(*) FILTER (bad_fields = 0) AS rows_loaded,
    count(*) FILTER (bad_fields > 0) AS rows_rejected
FROM delivery_file_check
JOIN entity_files USING (file_name)
LEFT JOIN delivered_lines USING (period, entity)
WHERE period = '2025_06'
GROUP BY ALL
