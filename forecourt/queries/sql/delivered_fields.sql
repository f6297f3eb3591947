-- One row per non-blank line of an entity file and business column: its text, and whether it fits.
-- uses: entity_files, period_files
SELECT
    period,
    entity,
    file_name AS source_file,
    line_id,
    column_name,
    list_position(expected, column_name) AS column_number,
    fields[list_position(header, column_name)] AS raw,
    nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '') AS text,
    text IS NULL OR CASE
        WHEN ends_with(column_name, '_id')
            THEN regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS BIGINT) NOTNULL
        WHEN column_name IN ('amount', 'fuel_price', 'quantity', 'price')
            THEN regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS INTEGER) NOTNULL
        WHEN ends_with(column_name, '_date')
            THEN regexp_full_match(text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                AND coalesce(try_cast(text AS DATE) >= DATE '0001-01-01', false)
        ELSE true
    END AS fits
FROM (
    SELECT
        *,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields,
        unnest(expected) AS column_name
    FROM delivery_lines
    JOIN period_files USING (file_path)
    JOIN entity_files USING (file_name)
    WHERE header IS NOT NULL AND trim(line_text, ' ') <> ''
)
