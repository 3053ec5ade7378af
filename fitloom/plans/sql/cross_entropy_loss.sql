WITH sound AS (
    SELECT DISTINCT run_id, image_id, batch_no, main_scores::DOUBLE[] AS z,
        CASE WHEN len(aux1_scores) = 10 AND len(list_filter(aux1_scores, lambda x: isfinite(x))) = 10
            THEN aux1_scores::DOUBLE[] END AS aux1,
        CASE WHEN len(aux2_scores) = 10 AND len(list_filter(aux2_scores, lambda x: isfinite(x))) = 10
            THEN aux2_scores::DOUBLE[] END AS aux2
    FROM head_scores
    WHERE len(main_scores) = 10 AND len(list_filter(main_scores, lambda x: isfinite(x))) = 10
),
per_image AS (
    SELECT run_id, list_transform([z, aux1, aux2], lambda head:
        ln(list_sum(list_transform(head, lambda x: exp(x - list_max(head))))) + list_max(head) - head[class_no + 1]
    ) AS losses
    FROM sound JOIN corpus_images USING (image_id)
    WHERE class_no BETWEEN 0 AND 9
)
SELECT run_id, count(*) AS n_images, avg(losses[1]) AS main_loss, count(losses[2] + losses[3]) AS n_with_aux,
    avg(losses[1] + 0.3 * (losses[2] + losses[3])) AS combined_loss
FROM per_image
GROUP BY run_id
