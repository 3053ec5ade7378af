SELECT block_id,
    CASE WHEN isfinite(med_inc) THEN try_cast(med_inc AS FLOAT) END AS med_inc,
    try_cast(trunc(house_age) AS TINYINT) AS house_age,
    try_cast(trunc(population) AS SMALLINT) AS population,
    try_cast(trunc(longitude) AS INTEGER) AS longitude,
    try_cast(trunc(med_house_val) AS BIGINT) AS med_house_val
FROM housing_blocks
