-- The calendar of a run on each day that a file arrived.
SELECT
    strftime(full_date, '%Y%m%d')::INTEGER AS date_key,
    full_date::DATE AS full_date,
    day(full_date)::INTEGER AS day,
    month(full_date)::INTEGER AS month,
    year(full_date)::INTEGER AS year,
    quarter(full_date)::INTEGER AS quarter,
    (isodow(full_date) - 1)::INTEGER AS day_of_week,
    dayname(full_date) AS day_name,
    monthname(full_date) AS month_name,
    isodow(full_date) >= 6 AS is_weekend,
    added_on
FROM (
    SELECT
        added_on,
        unnest(
            generate_series(added_on - INTERVAL 3 YEAR, added_on + INTERVAL 365 DAY, INTERVAL 1 DAY)
        ) AS full_date
    FROM (SELECT DISTINCT arrived_at::DATE AS added_on FROM delivery_files)
)
