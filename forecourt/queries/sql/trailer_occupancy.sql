-- uses: promote_trailers
SELECT
    *,
    (((rented + reserved) * 20000 + fleet_size) // nullif(2 * fleet_size, 0) * 0.01)::DECIMAL(18, 2)
        AS occupancy_percentage
FROM (
    SELECT
        day::DATE AS full_date,
        count(*) FILTER (trailer_status = 'rented') AS rented,
        count(*) FILTER (trailer_status = 'reserved') AS reserved,
        (SELECT count(*) FROM promote_trailers) AS fleet_size
    FROM generate_series(DATE '2022-07-30', DATE '2026-07-30', INTERVAL 1 DAY) AS calendar(day)
    LEFT JOIN promote_trailers ON day BETWEEN start_date AND end_date
    GROUP BY day
)
