WITH images AS (
    SELECT *, list_transform(regexp_extract_all(hex(pixels), '..'), lambda digits: ('0x' || digits)::INTEGER) AS bytes
    FROM corpus_images
    WHERE octet_length(pixels) = CASE corpus WHEN 'digits' THEN 784 WHEN 'objects' THEN 3072 END
),
cells AS (
    SELECT image_id, corpus, split_name, generate_subscripts(bytes, 1) - 1 AS place, unnest(bytes) / 255 AS x,
        CASE corpus WHEN 'digits' THEN 1 ELSE 3 END AS n_channels
    FROM images
)
SELECT corpus, (place % n_channels)::INTEGER AS channel_no, count(*) AS n_values,
    avg(x) AS pixel_mean, stddev_samp(x) AS pixel_std
FROM cells
WHERE split_name = 'train'
GROUP BY corpus, channel_no
