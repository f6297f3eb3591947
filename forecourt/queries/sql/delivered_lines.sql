-- One row per non-blank line: its business values as text, in the table's column order.
-- uses: delivered_fields
SELECT
    period,
    entity,
    source_file,
    list(text ORDER BY column_number) AS texts,
    arg_min(column_name, column_number) FILTER (NOT fits) AS column_name,
    arg_min(text, column_number) FILTER (NOT fits) AS bad_value,
    (count(*) FILTER (NOT fits))::INTEGER AS bad_fields
FROM delivered_fields
GROUP BY period, entity, source_file, line_id
