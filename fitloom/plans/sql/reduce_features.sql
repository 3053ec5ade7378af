WITH sound AS (
    SELECT DISTINCT run_id, image_id, batch_no, main_scores::DOUBLE[] AS z,
        CASE WHEN len(aux1_scores) = 10 AND len(list_filter(aux1_scores, lambda x: isfinite(x))) = 10
            THEN aux1_scores::DOUBLE[] END AS aux1
    FROM head_scores
    WHERE len(main_scores) = 10 AND len(list_filter(main_scores, lambda x: isfinite(x))) = 10
)
SELECT run_id, image_id, list_sum(z) AS score_sum, list_avg(z) AS score_mean, list_stddev_samp(z) AS score_std,
    list_sum(list_transform(aux1, lambda a, i: z[i] * a)) AS dot_aux1
FROM sound
