SELECT passenger_id,
    CASE WHEN full_name IS NOT NULL THEN dense_rank() OVER (ORDER BY full_name NULLS LAST) - 1 END AS full_name_code,
    CASE WHEN sex IS NOT NULL THEN dense_rank() OVER (ORDER BY sex NULLS LAST) - 1 END AS sex_code,
    CASE WHEN ticket IS NOT NULL THEN dense_rank() OVER (ORDER BY ticket NULLS LAST) - 1 END AS ticket_code,
    CASE WHEN cabin IS NOT NULL THEN dense_rank() OVER (ORDER BY cabin NULLS LAST) - 1 END AS cabin_code,
    CASE WHEN embarked IS NOT NULL THEN dense_rank() OVER (ORDER BY embarked NULLS LAST) - 1 END AS embarked_code
FROM passengers
