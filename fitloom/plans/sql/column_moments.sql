WITH cells AS (
    SELECT column_name, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM housing_blocks UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude, med_house_val))
)
SELECT column_name, count(x) AS n_values, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
    var_pop(x) AS var_population, var_samp(x) AS var_sample
FROM cells
GROUP BY column_name
