WITH sound AS (
    SELECT DISTINCT run_id, image_id, batch_no, main_scores::DOUBLE[] AS z
    FROM head_scores
    WHERE len(main_scores) = 10 AND len(list_filter(main_scores, lambda x: isfinite(x))) = 10
),
scores AS (SELECT image_id, generate_subscripts(z, 1) - 1 AS i, unnest(z) AS a FROM sound),
summed AS (SELECT image_id, i, sum(a) AS a FROM scores GROUP BY image_id, i),
images AS (
    SELECT image_id,
        list_transform(regexp_extract_all(hex(pixels), '..'), lambda digits: ('0x' || digits)::INTEGER) AS bytes
    FROM corpus_images
    WHERE corpus = 'digits' AND octet_length(pixels) = 784
),
cells AS (SELECT image_id, generate_subscripts(bytes, 1) - 1 AS j, unnest(bytes) / 255 AS b FROM images)
SELECT i::INTEGER AS i, j::INTEGER AS j, sum(a * b) AS product
FROM summed JOIN cells USING (image_id)
GROUP BY i, j
