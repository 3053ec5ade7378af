WITH sound AS (
    SELECT DISTINCT run_id, image_id, batch_no, main_scores::DOUBLE[] AS z,
        CASE WHEN len(aux1_scores) = 10 AND len(list_filter(aux1_scores, lambda x: isfinite(x))) = 10
            THEN aux1_scores::DOUBLE[] END AS aux1
    FROM head_scores
    WHERE len(main_scores) = 10 AND len(list_filter(main_scores, lambda x: isfinite(x))) = 10
),
batches AS (
    SELECT run_id, batch_no, list((z, aux1)) AS members FROM sound WHERE aux1 IS NOT NULL GROUP BY run_id, batch_no
)
SELECT run_id, batch_no, len(members) AS n_images,
    list_transform(range(1, 11), lambda i: list_transform(range(1, 11), lambda j:
        list_sum(list_transform(members, lambda member: member[1][i] * member[2][j])))) AS product
FROM batches
