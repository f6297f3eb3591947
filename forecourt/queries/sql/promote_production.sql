-- uses: stage_counts
SELECT
    entity,
    cleaned AS cleaned_rows,
    production AS production_rows,
    cleaned - production AS dropped_rows
FROM stage_counts
