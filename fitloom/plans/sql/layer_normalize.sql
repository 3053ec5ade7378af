WITH sound AS (
    SELECT DISTINCT run_id, image_id, batch_no, main_scores::DOUBLE[] AS z
    FROM head_scores
    WHERE len(main_scores) = 10 AND len(list_filter(main_scores, lambda x: isfinite(x))) = 10
)
SELECT run_id, image_id, list_transform(z, lambda x: (x - list_avg(z)) / sqrt(list_var_pop(z) + 0.00001)) AS normalized
FROM sound
