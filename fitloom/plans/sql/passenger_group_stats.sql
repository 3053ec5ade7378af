SELECT pclass, embarked, count(*) AS n_rows,
    avg(fare) FILTER (isfinite(fare)) AS fare_mean, median(fare) FILTER (isfinite(fare)) AS fare_median,
    avg(age) FILTER (isfinite(age)) AS age_mean, median(age) FILTER (isfinite(age)) AS age_median
FROM passengers
WHERE pclass IS NOT NULL AND embarked IS NOT NULL
GROUP BY pclass, embarked
