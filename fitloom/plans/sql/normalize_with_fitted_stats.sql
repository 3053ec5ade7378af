WITH images AS (
    SELECT *, list_transform(regexp_extract_all(hex(pixels), '..'), lambda digits: ('0x' || digits)::INTEGER) AS bytes
    FROM corpus_images
    WHERE octet_length(pixels) = CASE corpus WHEN 'digits' THEN 784 WHEN 'objects' THEN 3072 END
),
cells AS (
    SELECT image_id, corpus, split_name, generate_subscripts(bytes, 1) - 1 AS place, unnest(bytes) / 255 AS x,
        CASE corpus WHEN 'digits' THEN 1 ELSE 3 END AS n_channels
    FROM images
),
stats AS (
    SELECT corpus, place % n_channels AS channel_no, avg(x) AS mean, nullif(stddev_samp(x), 0) AS deviation
    FROM cells
    WHERE split_name = 'train'
    GROUP BY corpus, channel_no
)
SELECT image_id, cells.corpus,
    CASE WHEN count(deviation) = count(*) THEN list(((x - mean) / deviation)::FLOAT ORDER BY channel_no, place) END
        AS features
FROM cells LEFT JOIN stats ON stats.corpus = cells.corpus AND channel_no = place % n_channels
WHERE split_name = 'test'
GROUP BY image_id, cells.corpus
