WITH texts AS (
    SELECT unnest(regexp_split_to_array(decode(file_bytes), '\r?\n')[2:]) AS line
    FROM data_files
    WHERE regexp_full_match(file_path, 'wine/[^/]*\.csv')
),
parsed AS (
    SELECT list_transform(string_split(line, ';'), lambda field: CASE
        WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN try_cast(field AS DOUBLE)
    END) AS fields
    FROM texts
),
cells AS (
    SELECT unnest(range(11))::INTEGER AS feature_no, unnest(fields[:11]) AS x
    FROM parsed
    WHERE len(fields) = 12 AND len(list_filter(fields, lambda x: isfinite(x))) = 12
        AND trunc(fields[12]) BETWEEN 0 AND 9
)
SELECT feature_no, count(*) AS n_values, avg(x) AS mean_value, var_samp(x) AS var_sample
FROM cells
GROUP BY feature_no
