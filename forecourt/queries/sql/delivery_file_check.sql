-- uses: entity_files, period_files
SELECT
    period,
    file_name,
    CASE
        WHEN expected IS NULL THEN 'unknown'
        WHEN file_path IS NULL THEN 'missing'
        WHEN header IS NULL THEN 'empty'
        WHEN lines IS NULL THEN 'no_rows'
        ELSE 'ready'
    END AS status,
    if(header IS NULL, 0, coalesce(lines, 0)) AS data_lines,
    if(status IN ('ready', 'no_rows'),
        array_to_string([c FOR c IN expected IF NOT list_contains(header, c)], ','), NULL)
        AS missing_columns,
    if(status IN ('ready', 'no_rows'),
        array_to_string([c FOR c IN header IF NOT list_contains(expected, c)], ','), NULL)
        AS extra_columns
FROM (
    SELECT *, unnest((SELECT list(DISTINCT period) FROM period_files)) AS period FROM entity_files
)
FULL JOIN period_files USING (period, file_name)
LEFT JOIN (
    SELECT file_path, count(*) AS lines
    FROM delivery_lines
    WHERE trim(line_text, ' ') <> ''
    GROUP BY ALL
) USING (file_path)
