-- uses: delivered_lines
SELECT period, source_file, column_name, bad_value, bad_fields
FROM delivered_lines
WHERE bad_fields > 0
