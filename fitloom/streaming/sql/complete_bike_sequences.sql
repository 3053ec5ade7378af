SELECT station_id, (instant - 1) // 24 AS seq_no, list(temperature ORDER BY instant) AS temperatures,
    list(weathersit ORDER BY instant) AS weather, list(cnt ORDER BY instant) AS targets
FROM (SELECT DISTINCT * FROM bike_hours)
WHERE instant >= 1
GROUP BY station_id, seq_no
HAVING count(*) = 24
