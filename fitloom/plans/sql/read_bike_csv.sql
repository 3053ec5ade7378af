WITH files AS (
    SELECT file_id, regexp_split_to_array(decode(file_bytes), '\r?\n') AS texts
    FROM data_files
    WHERE regexp_full_match(file_path, 'bikes/[^/]*\.csv')
),
numbered AS (
    SELECT file_id, generate_subscripts(texts, 1)::INTEGER AS line_no, unnest(texts) AS line FROM files
),
parsed AS (
    SELECT file_id, line_no, list_transform(string_split(line, ','), lambda field, place: CASE
        WHEN place = 2 AND regexp_full_match(field, '\d{4}-\d\d-\d\d') THEN day(try_cast(field AS DATE))
        WHEN place <> 2 AND regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(field AS DOUBLE)
    END) AS fields
    FROM numbered
    WHERE line_no > 1
)
SELECT file_id, line_no, fields::FLOAT[] AS numbers
FROM parsed
WHERE len(fields) = 17 AND len(list_filter(fields, lambda x: isfinite(try_cast(x AS FLOAT)))) = 17
