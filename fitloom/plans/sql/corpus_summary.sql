WITH images AS (
    SELECT *, list_transform(regexp_extract_all(hex(pixels), '..'), lambda digits: ('0x' || digits)::INTEGER) AS bytes
    FROM corpus_images
)
SELECT corpus, split_name, count(*) AS n_images, count(*) FILTER (class_no BETWEEN 0 AND 9) AS n_labeled,
    min(len(bytes))::INTEGER AS min_width, max(len(bytes))::INTEGER AS max_width,
    min(list_min(bytes)) AS min_value, max(list_max(bytes)) AS max_value
FROM images
GROUP BY corpus, split_name
