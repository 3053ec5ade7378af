WITH images AS (
    SELECT image_id,
        list_transform(regexp_extract_all(hex(pixels), '..'), lambda digits: ('0x' || digits)::SMALLINT) AS bytes
    FROM corpus_images
    WHERE corpus = 'objects' AND octet_length(pixels) = 3072
)
SELECT image_id,
    list_filter(bytes, lambda x, i: (i - 1) // 96 BETWEEN 4 AND 27 AND (i - 1) % 96 // 3 >= 8) AS cropped,
    list_filter(bytes, lambda x, i: (i - 1) % 96 = 93) AS last_column,
    list_transform(bytes, lambda x, i:
        CASE WHEN (i - 1) // 96 BETWEEN 8 AND 23 AND (i - 1) % 96 // 3 BETWEEN 4 AND 11 THEN 0 ELSE x END) AS masked
FROM images
