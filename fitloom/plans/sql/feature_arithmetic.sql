WITH sound AS (
    SELECT DISTINCT run_id, image_id, batch_no, main_scores::DOUBLE[] AS z,
        CASE WHEN len(aux1_scores) = 10 AND len(list_filter(aux1_scores, lambda x: isfinite(x))) = 10
            THEN aux1_scores::DOUBLE[] END AS aux1
    FROM head_scores
    WHERE len(main_scores) = 10 AND len(list_filter(main_scores, lambda x: isfinite(x))) = 10
)
SELECT run_id, image_id,
    list_transform(aux1, lambda a, i: z[i] + a) AS added,
    list_transform(aux1, lambda a, i: z[i] - a) AS subtracted,
    list_transform(aux1, lambda a, i: z[i] * a) AS multiplied,
    list_transform(aux1, lambda a, i: z[i] / nullif(a, 0)) AS divided,
    list_transform(z, lambda x: x * x) AS squared,
    list_transform(z, lambda x: 0.3 * x) AS scaled,
    list_transform(z, lambda x, i: x + (i - 1)) AS shifted
FROM sound
