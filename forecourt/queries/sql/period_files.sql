-- The files inside period folders, with their header's names.
SELECT
    file_path,
    file_path[:7] AS period,
    file_path[9:] AS file_name,
    [trim(name, '"') FOR name IN string_split(header_line, ',')] AS header
FROM delivery_files
WHERE regexp_matches(file_path, '^[0-9]{4}_(0[1-9]|1[0-2])/')
