WITH sound AS (
    SELECT DISTINCT run_id, image_id, batch_no, main_scores::DOUBLE[] AS z
    FROM head_scores
    WHERE len(main_scores) = 10 AND len(list_filter(main_scores, lambda x: isfinite(x))) = 10
)
SELECT project, corpus, class_no, class_name, count(*) AS n_scored, count(DISTINCT run_id) AS n_runs,
    100 * avg((list_position(z, list_max(z)) - 1 = class_no)::INTEGER) AS accuracy
FROM sound
JOIN training_runs USING (run_id)
JOIN corpus_images USING (image_id)
LEFT JOIN class_names USING (corpus, class_no)
WHERE class_no BETWEEN 0 AND 9
GROUP BY project, corpus, class_no, class_name
