WITH sound AS (
    SELECT DISTINCT run_id, image_id, batch_no, main_scores::DOUBLE[] AS z
    FROM head_scores
    WHERE len(main_scores) = 10 AND len(list_filter(main_scores, lambda x: isfinite(x))) = 10
),
weighted AS (SELECT *, list_transform(z, lambda x: exp(x - list_max(z))) AS weights FROM sound)
SELECT run_id, image_id, list_transform(weights, lambda w: w / list_sum(weights)) AS probabilities,
    list_position(z, list_max(z)) - 1 AS predicted
FROM weighted
