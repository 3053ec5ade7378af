WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY station_id ORDER BY instant) - 1) // 24 AS seq_no,
        count(*) OVER (PARTITION BY station_id) // 24 AS n_sequences,
        CASE WHEN isfinite(temperature) THEN temperature END AS degrees
    FROM (SELECT DISTINCT * FROM bike_hours)
),
scaled AS (
    SELECT *, (degrees - avg(degrees) OVER ()) / nullif(stddev_samp(degrees) OVER (), 0) AS z,
        CASE WHEN regexp_full_match(dteday, '\d{4}-\d\d-\d\d') THEN day(try_cast(dteday AS DATE)) END AS day_no,
        CASE WHEN weathersit BETWEEN 1 AND 4 THEN weathersit END AS weather
    FROM numbered
    WHERE seq_no < n_sequences
)
SELECT station_id, seq_no::INTEGER AS seq_no,
    list(list_transform(
        [instant, day_no, season, yr, mnth, hr, holiday, weekday, workingday, z, atemp, hum, windspeed, casual,
         registered, (weather = 1)::INTEGER, (weather = 2)::INTEGER, (weather = 3)::INTEGER, (weather = 4)::INTEGER],
        lambda x: CASE WHEN isfinite(x) THEN x END) ORDER BY instant) AS features,
    list(cnt ORDER BY instant) AS targets
FROM scaled
GROUP BY station_id, seq_no
