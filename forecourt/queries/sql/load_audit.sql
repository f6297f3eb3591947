-- uses: stage_counts
SELECT
    entity,
    unnest(['staged', 'cleaned', 'production', 'star']) AS stage,
    unnest([staged, cleaned, production, star]) AS row_count,
    unnest([NULL, staged - cleaned, cleaned - production, production - star]) AS rows_lost
FROM stage_counts
