WITH scored AS (
    SELECT image_id, list(run_id ORDER BY run_id) AS runs, list(main_scores ORDER BY run_id) AS vectors
    FROM (SELECT DISTINCT * FROM head_scores)
    GROUP BY image_id
)
SELECT image_id,
    CASE WHEN runs IS NULL THEN 'image_only' WHEN corpus IS NULL THEN 'scores_only' ELSE 'both' END AS match_status,
    class_no, coalesce(runs, []) AS run_ids, coalesce(vectors, []) AS scores
FROM corpus_images FULL JOIN scored USING (image_id)
