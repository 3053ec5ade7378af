WITH sound AS (
    SELECT DISTINCT run_id, image_id, batch_no, main_scores::DOUBLE[] AS z
    FROM head_scores
    WHERE len(main_scores) = 10 AND len(list_filter(main_scores, lambda x: isfinite(x))) = 10
)
SELECT run_id, count(*) AS n_images, count(*) FILTER (list_position(z, list_max(z)) - 1 = class_no) AS n_correct,
    100 * n_correct / n_images AS accuracy
FROM sound JOIN corpus_images USING (image_id)
WHERE class_no BETWEEN 0 AND 9
GROUP BY run_id
