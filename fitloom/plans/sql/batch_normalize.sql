WITH sound AS (
    SELECT DISTINCT run_id, image_id, batch_no, main_scores::DOUBLE[] AS z
    FROM head_scores
    WHERE len(main_scores) = 10 AND len(list_filter(main_scores, lambda x: isfinite(x))) = 10
),
cells AS (SELECT run_id, image_id, batch_no, generate_subscripts(z, 1) AS place, unnest(z) AS x FROM sound),
scaled AS (
    SELECT *, (x - avg(x) OVER batch) / sqrt(var_pop(x) OVER batch + 0.00001) AS y
    FROM cells
    WINDOW batch AS (PARTITION BY run_id, batch_no, place)
)
SELECT run_id, image_id, batch_no, list(y ORDER BY place) AS normalized
FROM scaled
GROUP BY run_id, image_id, batch_no
