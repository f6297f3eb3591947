SELECT *
FROM stg_trailers
WHERE trailer_status IS NOT NULL
  AND (trailer_status NOT IN ('rented', 'reserved') OR start_date <= end_date)
