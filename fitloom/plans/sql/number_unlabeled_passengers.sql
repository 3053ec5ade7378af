SELECT passenger_id, 891 + row_number() OVER (ORDER BY passenger_id) AS row_no
FROM passengers
WHERE survived IS NULL
