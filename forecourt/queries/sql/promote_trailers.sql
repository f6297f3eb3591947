-- uses: clean_trailers
SELECT *
FROM (
    SELECT DISTINCT
        * EXCLUDE (source_file) REPLACE (try_cast(registry_number AS INTEGER) AS registry_number)
    FROM clean_trailers t
    WHERE t.registry_number IS NULL
       OR regexp_full_match(t.registry_number, '[0-9]+')
          AND try_cast(t.registry_number AS INTEGER) IS NOT NULL
)
WHERE trailer_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY trailer_id) = 1
