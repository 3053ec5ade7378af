WITH titled AS (
    SELECT * REPLACE (CASE WHEN isfinite(age) THEN age END AS age, CASE WHEN isfinite(fare) THEN fare END AS fare),
        CASE WHEN regexp_matches(full_name, '[,.]') THEN
            regexp_replace(regexp_extract(full_name, '^[^,.]*[,.]([^,.]*)', 1),
                '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        END AS title
    FROM passengers
),
fares AS (SELECT pclass, avg(fare) AS usual_fare FROM titled WHERE source_file = 'train' GROUP BY pclass),
ages AS (SELECT title, round_even(median(age), 0) AS usual_age FROM titled WHERE source_file = 'train' GROUP BY title)
SELECT passenger_id, coalesce(titled.fare, usual_fare) AS fare, coalesce(titled.age, usual_age) AS age,
    titled.fare IS NULL AND usual_fare IS NOT NULL AS fare_filled,
    titled.age IS NULL AND usual_age IS NOT NULL AS age_filled
FROM titled LEFT JOIN fares USING (pclass) LEFT JOIN ages USING (title)
